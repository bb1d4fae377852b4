"""Character-level span tagger, trained on labelled spans and applied to texts of any length."""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import numpy as np

from zonetrail.llm.arrays import is_run_start, expand_runs, run_offsets
from zonetrail.llm.lstm_crf import Network, viterbi_scores, viterbi
from zonetrail.llm.texts import CharacterTable, code_points

# Each window has CORE characters, plus MARGIN characters of overlapping context on either side.
CORE, MARGIN = 320, 32

_WINDOWS_PER_BATCH = 512
_TRAINING_CHARS, _TRAINING_BATCH = 80, 48
_EMBEDDING, _HIDDEN = 6, 12
_PADDING = "\n"
_OUTSIDE_TAG = 0
_SYMBOLS = "\0A0é \n§" + string.ascii_lowercase + string.punctuation

# A labelled text as consecutive (segment, span kind) pairs. The kind is None outside any span.
Snippet = list[tuple[str, str | None]]


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _encode_character(character: str) -> int:
    """Encode lowercase ASCII letters and punctuation individually, other characters by class."""
    classes = {
        "0": str.isdecimal,
        "A": str.isupper,
        character: _SYMBOLS[1:].__contains__,
    }
    for symbol, predicate in [*classes.items(), ("é", str.isalpha), (" ", str.isspace)]:
        if predicate(character):
            return _SYMBOLS.index(symbol)
    return _SYMBOLS.index("§")


_SYMBOL_TABLE = CharacterTable(_encode_character)


@dataclass(frozen=True)
class Tagger:
    """BIO tagger: 0 is outside, ``2 * k + 1`` begins a ``kinds[k]`` span, ``2 * k + 2`` is inside."""

    kinds: Sequence[str]
    network: Network

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text, sorted by start offset.

        The full text is split into overlapping windows that are decoded independently. The core
        scores of consecutive windows with detections are then concatenated and decoded again as one
        sequence, so adjacent windows cannot conflict and a span can cross any number of them.
        """
        window_counts = np.array(
            [-(-len(text) // CORE) for text in texts], dtype=np.int64
        )
        sizes = window_counts * CORE + 2 * MARGIN
        padded = (
            (_PADDING * MARGIN + text).ljust(n, _PADDING)
            for text, n in zip(texts, sizes)
        )
        text_indices, window_indices = expand_runs(window_counts)
        starts = run_offsets(sizes)[text_indices] + window_indices * CORE
        candidates, scores = self._marked_windows(
            _SYMBOL_TABLE(code_points("".join(padded))), starts
        )

        run_starts = np.flatnonzero(
            is_run_start(
                text_indices[candidates], candidates - np.arange(len(candidates))
            )
        )
        run_lengths = np.diff(run_starts, append=len(candidates))
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for length in set(run_lengths.tolist()):
            batch_starts = run_starts[run_lengths == length]
            run_scores = np.concatenate(
                [scores[:, :, batch_starts + offset] for offset in range(length)]
            )
            for window, tags in zip(
                candidates[batch_starts],
                viterbi(run_scores, self.network.transitions).T,
            ):
                spans_by_text[text_indices[window]] += self._spans_of(
                    tags, int(window_indices[window]) * CORE
                )
        return [
            [
                span._replace(end=min(span.end, len(text)))
                for span in sorted(spans, key=lambda span: span.start)
                if span.start < len(text)
            ]
            for text, spans in zip(texts, spans_by_text)
        ]

    def _marked_windows(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and core scores of windows whose Viterbi path contains a span."""
        transitions = (
            self.network.transitions
            - self.network.transitions[_OUTSIDE_TAG, _OUTSIDE_TAG]
        )
        candidates = [np.zeros(0, dtype=np.int64)]
        core_scores = [np.zeros((CORE, len(transitions), 0), dtype=transitions.dtype)]
        offsets = np.arange(CORE + 2 * MARGIN)[:, None]
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            scores = self.network.scores(
                symbols[
                    starts[batch_start : batch_start + _WINDOWS_PER_BATCH] + offsets
                ]
            )
            # Normalise so that the all-outside path scores exactly 0.
            scores -= scores[:, [_OUTSIDE_TAG]]
            hits = np.flatnonzero(
                viterbi_scores(scores, transitions)[-1].max(axis=0) > 0
            )
            candidates.append(batch_start + hits)
            core_scores.append(scores[MARGIN:-MARGIN, :, hits])
        return np.concatenate(candidates), np.concatenate(core_scores, axis=2)

    def _spans_of(self, tags: np.ndarray, offset: int) -> list[Span]:
        kind_ids = (tags + 1) // 2
        boundaries = [
            *np.flatnonzero(is_run_start(kind_ids) | (tags % 2 == 1)).tolist(),
            len(tags),
        ]
        return [
            Span(self.kinds[kind_ids[start] - 1], offset + start, offset + end)
            for start, end in zip(boundaries, boundaries[1:])
            if kind_ids[start]
        ]


def train_tagger(
    kinds: Sequence[str], sample_snippet: Callable[[Random], Snippet], steps: int
) -> Tagger:
    """Train a tagger deterministically for ``steps`` steps on examples from ``sample_snippet``."""
    network = Network.random(len(_SYMBOLS), 2 * len(kinds) + 1, _EMBEDDING, _HIDDEN)
    letter_ids = [_SYMBOLS.index(letter) for letter in string.ascii_lowercase]
    network.embedding[:, letter_ids] = network.embedding[:, letter_ids[:1]]
    network.train(_generate_training_batches(kinds, sample_snippet, Random(0)), steps)
    return Tagger(kinds, network)


def _generate_training_batches(
    kinds: Sequence[str], sample_snippet: Callable[[Random], Snippet], rng: Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of symbols and tags, randomly cropping snippets to mimic inference windows."""
    while True:
        texts, batch_tags = [], []
        for _ in range(_TRAINING_BATCH):
            text, tags = "", []
            for segment, kind in sample_snippet(rng):
                first_tag = 2 * kinds.index(kind) + 1 if kind else _OUTSIDE_TAG
                text += segment
                tags += ([first_tag] + [first_tag + bool(kind)] * len(segment))[
                    : len(segment)
                ]
            start = rng.randint(0, max(len(text) - _TRAINING_CHARS, 0))
            window = slice(start, start + _TRAINING_CHARS)
            texts.append((text + _PADDING * _TRAINING_CHARS)[window])
            batch_tags.append((tags + [_OUTSIDE_TAG] * _TRAINING_CHARS)[window])
        symbols = _SYMBOL_TABLE(code_points("".join(texts))).reshape(
            _TRAINING_BATCH, -1
        )
        yield symbols.T.astype(np.intp, order="C"), np.array(batch_tags).T
