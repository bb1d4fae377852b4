"""Arrow UDF helpers for text columns, and vectorised word and character processing."""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from zonetrail.llm.arrays import distinct, mix64, run_slices, expand_runs, run_offsets

BATCH_BYTES, PIECE_BYTES = 1 << 23, 1 << 19
SPACE = ord(" ")

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Fixed per-row overhead, which bounds the row count of a chunk even when its texts are empty.
_ROW_BYTES = 64
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already sets a limit.

    Several copies of each batch are held off-heap, and text columns fill Spark's default 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def pieces(texts: pa.Array, chunk_bytes: int = PIECE_BYTES) -> list[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return run_slices(np.cumsum(lengths + _ROW_BYTES) // chunk_bytes)


def text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = PIECE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``function`` in an Arrow UDF over whole texts, treating nulls as empty strings.

    Texts are passed in chunks of about ``chunk_bytes`` bytes, so a task's working memory depends on
    its longest text rather than on Spark's batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in pieces(texts, chunk_bytes):
                yield function(texts[chunk].fill_null(""))

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so Spark does not inline it into every filter and column that uses it.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def lists_of_structs(
    row_indices: np.ndarray, num_rows: int, fields: dict[str, np.ndarray]
) -> pa.ListArray:
    """Group ``fields`` into ``num_rows`` lists of structs by ``row_indices``, which must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


class Words:
    """A batch of UTF-8 texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), dtype=np.uint8)
        is_whitespace = (self.data == SPACE) | (
            self.data - ord("\t") <= ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) // 8
        word_indices, block_indices = expand_runs(block_counts)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        blocks = uint64_view[self.starts[word_indices] + 8 * block_indices]
        blocks &= _LOW_BYTE_MASKS[
            np.minimum(lengths[word_indices] - 8 * block_indices, 8)
        ]
        salted_blocks = blocks + (block_indices + 1).astype(np.uint64) * _ODD_MULTIPLIER
        return mix64(
            np.add.reduceat(mix64(salted_blocks), run_offsets(block_counts))
            + lengths.astype(np.uint64)
        )


def ngram_hashes(
    tokens: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine token hashes into n-gram hashes and return them with each text's n-gram count.

    ``counts`` holds the token count of each text. A non-empty text with fewer than ``n`` tokens
    yields a single hash of all its tokens.
    """
    padded = np.insert(tokens, np.repeat(np.cumsum(counts), n - 1), 0)
    length = len(padded) - (n - 1)
    combined = padded[:length]
    for offset in range(1, n):
        combined = combined * _ODD_MULTIPLIER + padded[offset : offset + length]
    ngram_counts = np.maximum(counts - (n - 1), counts > 0)
    mask_run_lengths = np.column_stack(
        [ngram_counts, counts + (n - 1) - ngram_counts]
    ).ravel()
    valid_mask = np.repeat(np.tile([True, False], len(counts)), mask_run_lengths)
    return mix64(combined[valid_mask[:length]]), ngram_counts


def code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


class CharacterTable:
    """Lazy lookup table of code points to positive integers, calling ``encode`` once for each."""

    def __init__(self, encode: Callable[[str], int]):
        self._rule = encode
        self._known: np.ndarray | None = None

    def __reduce__(self) -> tuple:
        return type(self), (self._rule,)

    def __call__(self, char_codes: np.ndarray) -> np.ndarray:
        if self._known is None:
            self._known = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
        mapped = self._known.take(char_codes)
        if mapped.all():
            return mapped
        for char_code in distinct(char_codes[mapped == 0]):
            self._known[char_code] = self._rule(chr(char_code))
        return self._known.take(char_codes)


def _normalise_character(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return ord(character.lower()[0]) if is_word_char else SPACE


_NORMALISATION_TABLE = CharacterTable(_normalise_character)


def normalise_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised texts as one array of code points, with each text's start offset.

    Letters are lowercased, and anything other than a letter, mark or digit becomes a space. A space
    precedes and follows each text. Character offsets within each text are preserved.
    """
    lengths = np.array([len(text) + 1 for text in texts], dtype=np.int64)
    return (
        _NORMALISATION_TABLE(code_points(" ".join(["", *texts, ""]))),
        run_offsets(lengths) + 1,
    )
