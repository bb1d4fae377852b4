"""Approximate matching of benchmark passages against texts, using the q-gram lemma.

A passage of ``w`` characters with ``k`` edits retains at least ``w + 1 - q * (k + 1)`` of its
q-grams, and its alignment stays within ``k + 1`` adjacent diagonals. It therefore suffices to count
shared q-grams in overlapping diagonal bands and align only where a band reaches that threshold
(Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches", 2006). The
filter has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from zonetrail.llm.arrays import is_run_start, run_slices, expand_runs, run_offsets
from zonetrail.llm.texts import SPACE, normalise_texts

HITS_AT_ONCE = 1 << 19
ALIGNMENTS_AT_ONCE = 1 << 13

_HASH_MULTIPLIER = 0x9E3779B1
_BUCKETS_PER_GRAM = 8


@dataclass(frozen=True)
class MatchSettings:
    """Settings that define when a text matches a benchmark item.

    Matching is case-insensitive, and runs of punctuation and whitespace collapse to one space. Each
    item is split into passages of ``passage_chars`` characters, starting every ``stride``
    characters, with the last aligned to the item's end. A shorter item is a single passage, and
    items under ``min_chars`` are skipped because clean texts would match them by chance. A passage
    allows up to ``error_rate`` edits per character, and fewer than one per ``q`` characters.

    To detect excerpts, items longer than ``excerpt_chars`` also get passages of that length, every
    ``excerpt_stride`` characters. The long passages still catch copies whose edits are too
    clustered for the short ones. An exact quote matches if it has at least ``quote_words`` words
    and ``min_chars`` characters, regardless of where it starts in the item.
    """

    passage_chars: int = 80
    stride: int = 8
    error_rate: float = 0.1
    q: int = 7
    min_chars: int = 30
    excerpt_chars: int = 48
    excerpt_stride: int = 4
    quote_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and in this order"
            )
        if self.stride < 1 or not 0 <= self.error_rate < 1 / self.q:
            raise ValueError(
                "stride must be positive, and error_rate from 0 to below 1 / q"
            )
        if min(self.excerpt_chars, self.excerpt_stride, self.quote_words) < 1:
            raise ValueError(
                "excerpt_chars, excerpt_stride and quote_words must be positive"
            )


class _NormalisedTexts:
    """Texts concatenated into one code point array; ``origin`` maps back to source offsets."""

    def __init__(self, texts: Sequence[str]):
        folded, self._offsets = normalise_texts(texts)
        self._places = np.flatnonzero(
            np.append(True, np.maximum(folded[1:], folded[:-1]) > SPACE)
        )
        self.points = folded[self._places]
        self.starts = np.searchsorted(self._places, self._offsets)
        self.ends = np.maximum(
            np.append(self.starts[1:], len(self.points)) - 1, self.starts
        )

    def origin(self, row: np.ndarray, pos: np.ndarray) -> np.ndarray:
        clipped = np.clip(pos, self.starts[row], self.ends[row] - 1)
        return self._places[clipped] - self._offsets[row]


class _Segments:
    """Item segments, each with an edit ``budget``. Both starts and ends are in ascending order."""

    def __init__(
        self,
        item: np.ndarray,
        start: np.ndarray,
        length: np.ndarray,
        budget: np.ndarray,
    ):
        self.item = item
        self.start = start
        self.length = length
        self.budget = budget
        self.end = start + length

    def needed(self, items: int, q: int) -> np.ndarray:
        """Return, per item, the minimum shared q-gram count for any of its segments to match."""
        min_hits = np.full(items, np.iinfo(np.int32).max, dtype=np.int64)
        np.minimum.at(min_hits, self.item, self.length + 1 - q * (self.budget + 1))
        return min_hits


def _extract_passages(
    starts: np.ndarray,
    sizes: np.ndarray,
    window: int,
    stride: int,
    settings: MatchSettings,
) -> _Segments:
    """Extract sliding windows of ``window`` characters from each non-empty item."""
    slack = np.maximum(sizes - window, 0)
    item, index = expand_runs((sizes > 0) + -(-slack // stride))
    length = (sizes - slack)[item]
    allowed_edits = np.floor(length * settings.error_rate + 1e-9).astype(np.int64)
    budget = np.minimum(allowed_edits, length // settings.q - 1)
    return _Segments(
        item, starts[item] + np.minimum(index * stride, slack[item]), length, budget
    )


def _extract_quotes(
    items: _NormalisedTexts, below: int, settings: MatchSettings
) -> _Segments:
    """Extract the shortest qualifying quote from each word, if under ``below`` characters."""
    word_bounds = np.flatnonzero(np.diff(items.points > SPACE)) + 1
    starts, ends = word_bounds[::2], word_bounds[1::2]
    min_last_word = np.arange(len(starts)) + settings.quote_words - 1
    last_word = np.maximum(
        min_last_word, np.searchsorted(ends, starts + settings.min_chars)
    )
    start = starts[last_word < len(ends)]
    end = ends[last_word[last_word < len(ends)]]
    item = np.searchsorted(items.starts, start, side="right") - 1
    is_valid = (end <= items.ends[item]) & (end - start < below)
    length = (end - start)[is_valid]
    return _Segments(item[is_valid], start[is_valid], length, np.zeros_like(length))


class PassageIndex:
    """An inverted q-gram index over the passages and quotes of benchmark items."""

    def __init__(self, items: Sequence[str], settings: MatchSettings):
        normalised = _NormalisedTexts(items)
        self._points = normalised.points
        self._q = settings.q
        starts = normalised.starts
        sizes = normalised.ends - normalised.starts
        sizes[sizes < settings.min_chars] = 0

        window = settings.passage_chars
        stride = settings.stride
        kinds = [_extract_passages(starts, sizes, window, stride, settings)]
        if (excerpt_window := max(settings.excerpt_chars, settings.min_chars)) < window:
            window = excerpt_window
            stride = settings.excerpt_stride
            kinds.append(
                _extract_passages(
                    starts, sizes * (sizes > window), window, stride, settings
                )
            )
        self.passage_counts = sum(
            np.bincount(kind.item, minlength=len(items)) for kind in kinds
        )
        # Longer quotes contain a full passage, so passage matching already detects them.
        kinds.append(_extract_quotes(normalised, window + stride - 1, settings))
        self._kinds, self._item_starts = kinds, starts
        self._first_numbers = run_offsets(np.array([len(kind.item) for kind in kinds]))
        self._reach = (
            max(int(kind.length.max(initial=self._q)) for kind in kinds) - self._q
        )
        # Bands are two steps wide and start every step, so each alignment fits within one band.
        self._step = int(kinds[0].budget.max(initial=1))

        item, pos = expand_runs(np.maximum(sizes - self._q + 1, 0))
        pos += starts[item]
        self._needed_by_kind = np.array(
            [kind.needed(len(items), self._q) for kind in kinds]
        )
        self._needed = np.zeros(len(self._points), dtype=np.int32)
        self._needed[pos] = self._needed_by_kind.min(axis=0)[item]
        self._bits = (_BUCKETS_PER_GRAM * len(self._points)).bit_length()
        buckets = self._buckets(self._points)[pos]
        self._places = pos[np.argsort(buckets, kind="stable")]
        self._firsts = np.cumsum(
            np.bincount(buckets + 1, minlength=2**self._bits + 1), dtype="i4"
        )
        self._occurs = np.diff(self._firsts) > 0

    def find(self, texts: Sequence[str]) -> pa.Table:
        """Return, per text ``row`` and matched ``item``, the number of matching ``passages``, the
        minimum ``edits``, and the overall ``start`` and ``end`` of the matches. Quotes contribute
        to every aggregate except the passage count."""
        text = _NormalisedTexts(texts)
        verified = [np.zeros((6, 0), dtype=np.int64)]
        for text_pos, item_pos in self._hits(text.points):
            even, odd = (
                self._filter(text, text_pos, item_pos, parity) for parity in (0, 1)
            )
            for kind, candidates in enumerate(map(np.hstack, zip(even, odd))):
                for offset in range(0, candidates.shape[1], ALIGNMENTS_AT_ONCE):
                    batch = candidates[:, offset : offset + ALIGNMENTS_AT_ONCE]
                    verified.append(self._verify(text, kind, *batch))
        row, item, segment_id, *measures = np.hstack(verified)
        passage_id = pa.array(segment_id, mask=segment_id >= self._first_numbers[-1])
        aggregations = {
            "passages": "count_distinct",
            "edits": "min",
            "start": "min",
            "end": "max",
        }
        names = ["row", "item", *aggregations]
        matches = pa.table([row, item, passage_id, *measures], names)
        by_item = matches.group_by(names[:2], use_threads=False)
        return (
            by_item.aggregate(list(aggregations.items()))
            .rename_columns(names)
            .sort_by("row")
        )

    def _buckets(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a bucket. Collisions only add candidates."""
        hashes = np.zeros(max(len(code_points) - self._q + 1, 0), dtype=np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> (32 - self._bits)).astype(np.intp)

    def _hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and item positions of shared q-grams in bounded, overlapping batches."""
        buckets = self._buckets(code_points)
        positions = np.flatnonzero(self._occurs[buckets])
        bucket_starts = self._firsts[buckets[positions]]
        counts = self._firsts[buckets[positions] + 1] - bucket_starts
        for batch in run_slices(np.cumsum(counts) // HITS_AT_ONCE):
            batch = slice(batch.start, batch.stop + self._reach + self._step)
            hit, offset = expand_runs(counts[batch])
            yield positions[batch][hit], self._places[
                bucket_starts[batch][hit] + offset
            ]

    def _filter(
        self,
        text: _NormalisedTexts,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        parity: int,
    ) -> list[np.ndarray]:
        """Return (row, segment, lowest diagonal) by kind for even or odd bands with enough hits."""
        width = 2 * self._step
        band_stride = len(self._points) + self._reach
        shifted_diagonal = text_pos - item_pos + parity * self._step
        # Sort by band, then item position, so the hits of each band are contiguous.
        hits = np.sort(shifted_diagonal // width * band_stride + item_pos)

        def filter_windows(
            first_hit: np.ndarray, min_hits: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            last_hit = first_hit + min_hits - 1
            extent = hits.take(last_hit, mode="clip") - hits[first_hit]
            is_dense = (last_hit < len(hits)) & (extent <= self._reach)
            return first_hit[is_dense], extent[is_dense]

        seeds, _ = filter_windows(
            np.arange(len(hits)), self._needed[hits - hits // band_stride * band_stride]
        )
        item = (
            np.searchsorted(self._item_starts, hits[seeds] % band_stride, side="right")
            - 1
        )
        by_kind = []
        for segments, min_hits in zip(self._kinds, self._needed_by_kind):
            first_hit, extent = filter_windows(seeds, min_hits[item])
            band, start = np.divmod(hits[first_hit], band_stride)
            diagonal = band * width - parity * self._step
            low = np.searchsorted(segments.end, start + extent + self._q)
            run, segment = _expand_ranges(
                low, np.searchsorted(segments.start, start, side="right")
            )
            # A band may cross the boundary between adjacent texts.
            pos = (start + diagonal)[run]
            row_ranges = np.searchsorted(text.ends, pos), np.searchsorted(
                text.starts, pos + width
            )
            range_idx, row = _expand_ranges(*row_ranges)
            candidates = np.array([row, segment[range_idx], diagonal[run][range_idx]])
            candidates = candidates[:, np.lexsort(candidates)]
            by_kind.append(candidates[:, is_run_start(*candidates)])
        return by_kind

    def _verify(
        self,
        text: _NormalisedTexts,
        kind: int,
        row: np.ndarray,
        segment: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Run a banded semi-global alignment of each segment to its row; keep those in budget."""
        segments = self._kinds[kind]
        start = segments.start[segment]
        length = segments.length[segment]
        offsets = np.arange(2 * self._step, dtype=np.int32)[:, None]
        positions = start + diagonal + np.arange(length.max() + len(offsets))[:, None]
        in_bounds = (positions >= text.starts[row]) & (positions < text.ends[row])
        text_chars = text.points.take(positions, mode="clip") * in_bounds
        edits = np.zeros((len(offsets), len(row)), dtype=np.int32)
        for i in range(length.max()):
            item_chars = self._points.take(start + i, mode="clip")
            costs = edits + (text_chars[i : i + len(offsets)] != item_chars)
            np.minimum(costs[:-1], edits[1:] + 1, out=costs[:-1])
            np.copyto(
                edits,
                np.minimum.accumulate(costs - offsets) + offsets,
                where=i < length,
            )
        min_edits = edits.min(axis=0)
        pos = start + diagonal + edits.argmin(axis=0)
        span = text.origin(row, pos), text.origin(row, pos + length - 1) + 1
        segment_id = self._first_numbers[kind] + segment
        alignments = np.array(
            [row, segments.item[segment], segment_id, min_edits, *span]
        )
        return alignments[:, min_edits <= segments.budget[segment]]


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    range_idx, offset = expand_runs(np.maximum(stops - starts, 0))
    return range_idx, starts[range_idx] + offset
