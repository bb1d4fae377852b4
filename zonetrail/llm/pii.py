"""Detects PII with regex patterns, plus a trained character-level tagger for other formats."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonetrail.llm.pii_examples import draw_varied, sample_snippets
from zonetrail.llm.pii_patterns import PII_KINDS, is_valid, find_pattern_spans
from zonetrail.llm.tagger import Span, Tagger, train_tagger
from zonetrail.llm.texts import text_udf

_CHUNK_BYTES = 1 << 21
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, learned: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)


def fit_pii_tagger(
    labelled: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    max_snippets: int = 2_000,
    steps: int = 600,
) -> Tagger | None:
    """Train a tagger on ``text`` and its labelled ``spans`` (``kind``, ``start``, ``end``).

    Spans can be annotated manually or produced by ``detect_pii`` without a tagger. Training runs in
    a single process on at most ``max_snippets`` short snippets per kind, plus twice that number of
    other snippets. The standard kinds are augmented with formats that the patterns miss. Returns
    ``None`` if there is no text to train on.
    """
    strata = sample_snippets(labelled, kinds, max_snippets)
    return (
        train_tagger(kinds, partial(draw_varied, strata, kinds), steps)
        if strata
        else None
    )


def detect_pii(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add ``spans`` for the emails, IP addresses, card and phone numbers in each full ``text``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``learned`` flag.
    Pattern matches are always kept. Tagger spans are added if they overlap no pattern match and
    pass the same validation. Spans are sorted by start, then kind; null or empty texts have none.
    All rows are preserved, an existing ``spans`` column is replaced, and no shuffle is required.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        tagged = tagger.spans(texts) if tagger else [[]] * len(texts)
        return pa.array(map(_merge_spans, texts, tagged), _SPANS_ARROW_TYPE)

    return docs.withColumn(
        "spans", text_udf(detect_spans, _SPANS_SCHEMA, _CHUNK_BYTES)("text")
    )


def _merge_spans(text: str, tagged: list[Span]) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, False) for span in find_pattern_spans(text)]
    if not tagged:
        return spans
    pattern_mask = np.zeros(len(text), dtype=bool)
    for _, start, end, _ in spans:
        pattern_mask[start:end] = True
    for kind, start, end in tagged:
        if is_valid(kind, text[start:end]) and not pattern_mask[start:end].any():
            spans.append((kind, start, end, True))
    return sorted(spans, key=lambda span: span[1])
