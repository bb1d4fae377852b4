"""Word shingle sets and their MinHash sketches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from zonetrail.llm.arrays import distinct, mix64, run_offsets
from zonetrail.llm.texts import Words, ngram_hashes, pieces, text_udf

SIGNATURE_TOKENS = 128
TOKEN_BYTES = 2

_SKETCH_SCHEMA = "n_shingles long, digest binary, roots array<long>, signature binary"


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields one shingle,
    and a text without words yields an empty set.
    """
    sets = []
    for chunk in pieces(texts):
        words = Words(pc.ascii_lower(texts[chunk]))
        hashes, counts = ngram_hashes(words.hashes(), words.counts, shingle_size)
        sets += map(distinct, np.split(hashes, run_offsets(counts)[1:]))
    return sets


def sketch(docs: DataFrame, shingle_size: int, num_roots: int) -> DataFrame:
    """Compute the size, 128-bit ``digest`` and MinHash values of each ``doc_id``'s shingle set.

    Two sets share a MinHash value with probability equal to their Jaccard similarity. The ``roots``
    are 64 bits wide to avoid collisions across the corpus. Values in the ``signature`` are only
    compared within a tree node, so they are truncated to ``TOKEN_BYTES``.
    """
    multipliers = (
        mix64(np.arange(1, num_roots + SIGNATURE_TOKENS + 1, dtype=np.uint64)) | 1
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_size)
        sizes = np.array([len(shingles) for shingles in sets], dtype=np.int64)
        shingles = np.concatenate(sets)
        root_hashes = _minhashes(shingles, sizes, multipliers[:num_roots]).view(
            np.int64
        )
        signatures = _minhashes(
            shingles.astype(np.uint32), sizes, multipliers[num_roots:].astype(np.uint32)
        )
        columns = {
            "n_shingles": pa.array(sizes),
            "digest": pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            "roots": pa.array(list(root_hashes)),
            "signature": pa.array(
                [row.tobytes() for row in signatures.astype(f"<u{TOKEN_BYTES}")]
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    sketches = docs.select(
        "doc_id", text_udf(compute_sketches, _SKETCH_SCHEMA)("text").alias("sketch")
    )
    return sketches.select("doc_id", "sketch.*")


def _minhashes(
    shingles: np.ndarray, sizes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute each set's MinHash values, using one permutation per odd multiplier."""
    minima = np.zeros((len(sizes), len(multipliers)), dtype=shingles.dtype)
    non_empty = np.flatnonzero(sizes)
    starts = run_offsets(sizes)[non_empty]
    permuted = np.empty_like(shingles)
    for column, multiplier in enumerate(multipliers):
        np.multiply(shingles, multiplier, out=permuted)
        minima[non_empty, column] = np.minimum.reduceat(permuted, starts)
    return minima
