"""Tokenises texts into words and detects quotation and direct address from their context."""

import re
from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonetrail.llm.texts import SPACE, normalise_texts

CONTEXT_WORDS = 4

# Cue words for direct address and reported speech in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yourself youre ur dich dir dein bist toi vous êtes eres usted tú".split()
)
REPORTED_SPEECH_WORDS = (
    "said says wrote called quoted quote word term slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra"
).split()

_QUOTATION = re.compile(r'"[^"\n]*"|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»|\n[ \t]*>.*')
_QUOTATION_MARKS = '"“„«>'


class Mentions:
    """Word occurrences: mention ``i`` is ``vocabulary[word[i]]`` at ``start[i]`` in ``row[i]``.

    A word is a lowercased run of letters and digits.
    """

    def __init__(self, texts: Sequence[str]):
        code_points, offsets = normalise_texts(texts)
        in_word = code_points != SPACE
        starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
        self.row = np.searchsorted(offsets, starts, "right") - 1
        self.start = starts - offsets[self.row]

        normalised = pa.array([str(code_points, "utf-32-le")], pa.large_string())
        words = pc.ascii_split_whitespace(normalised).values[1:-1].dictionary_encode()
        self.vocabulary = words.dictionary
        self.word = words.indices.to_numpy()

        quotation_bounds = [
            offset - 1 + bound
            for text, offset in zip(texts, offsets.tolist())
            if any(mark in text for mark in _QUOTATION_MARKS)
            for quotation in _QUOTATION.finditer("\n" + text)
            for bound in quotation.span()
        ]
        self._quotation_edges = np.searchsorted(starts, quotation_bounds)

    def quoted(self, mentions: np.ndarray) -> np.ndarray:
        """Flag mentions inside quotation marks or a block quote, or after a reported-speech cue."""
        in_quotes = np.searchsorted(self._quotation_edges, mentions, "right") % 2 == 1
        return in_quotes | self._near(
            mentions, REPORTED_SPEECH_WORDS, range(-CONTEXT_WORDS, 0)
        )

    def addressed(self, mentions: np.ndarray) -> np.ndarray:
        """Flag mentions with a second-person word in their context window."""
        return self._near(
            mentions, SECOND_PERSON_WORDS, range(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
        )

    def neighbours(self, mentions: np.ndarray, offset: int) -> np.ndarray:
        """Return the word id ``offset`` words from each mention, or -1 if outside its text."""
        indices = mentions + offset
        same_text = self.row.take(indices, mode="clip") == self.row[mentions]
        in_bounds = same_text & (indices >= 0) & (indices < len(self.word))
        return np.where(in_bounds, self.word.take(indices, mode="clip"), -1)

    def _near(
        self, mentions: np.ndarray, cues: Collection[str], window: range
    ) -> np.ndarray:
        is_cue = np.append(pc.is_in(self.vocabulary, pa.array(cues)), False)
        return np.any(
            [is_cue[self.neighbours(mentions, offset)] for offset in window], axis=0
        )
