"""Test PII detection: regex patterns, LSTM-CRF computations and additional spans from the tagger.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df, random_text, stored_rows
from zonetrail.llm import queries
from zonetrail.llm.lstm_crf import Network, viterbi
from zonetrail.llm.pii import detect_pii, fit_pii_tagger
from zonetrail.llm.pii_patterns import PII_KINDS, find_pattern_spans
from zonetrail.llm.tables import read_table
from zonetrail.llm.tagger import CORE, train_tagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])), key=lambda s: s[1]
    )


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    return fit_pii_tagger(detect_pii(read_table(spark, medium_dir, "documents")))


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = Random(0), set()
    fragments = [
        *"..@@+- (_aé٣",
        "0",
        "7",
        "18",
        "255",
        "256",
        "0004",
        "4111",
        "b.c",
        "1.2.",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(24)))
        assert find_pattern_spans(text) == reference_spans(text), text
        seen_kinds.update(span.kind for span in find_pattern_spans(text))
    assert seen_kinds == set(PII_KINDS)


@pytest.mark.parametrize("unit", ["a", "1", "@", "+1(", "1 ", " @a.b"])
def test_patterns_handle_long_repetitive_text(unit):
    assert find_pattern_spans(unit * 200_000 + "; a@b.c")[-1].kind == "email"


def test_loss_gradient_and_viterbi_path_match_brute_force():
    rng = np.random.default_rng(0)
    params = vars(Network.random(symbols=5, tags=3, width=2, hidden=3)).values()
    network = Network(*(rng.normal(0, 1, param.shape) for param in params))
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))
    loss, gradient = network.gradient(symbols, tags)

    emissions = network.scores(symbols)
    paths = np.array(list(product(range(3), repeat=4)))
    transition_scores = network.transitions[paths[:, :-1], paths[:, 1:]].sum(
        axis=1, keepdims=True
    )
    path_scores = emissions[range(4), paths].sum(axis=1) + transition_scores
    gold_scores = path_scores[np.ravel_multi_index(tags, [3] * 4), [0, 1]]
    assert loss == pytest.approx(
        np.mean(np.logaddexp.reduce(path_scores) - gold_scores)
    )
    assert np.array_equal(
        viterbi(emissions, network.transitions).T, paths[path_scores.argmax(axis=0)]
    )

    for weights, grads in zip(vars(network).values(), vars(gradient).values()):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            numerical_grad = (network.gradient(symbols, tags)[0] - loss) / 1e-7
            weights[index] -= 1e-7
            assert grads[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_tagger_recall_on_held_out_documents(tagger, medium_dir, large_dir):
    training_texts = {doc["text"] for doc in stored_rows(medium_dir, "documents")}
    texts = [doc["text"] for doc in stored_rows(large_dir, "documents")[-1200:]]
    texts = [text for text in texts if text not in training_texts]
    pairs = [
        (set(pred), set(reference_spans(t)))
        for t, pred in zip(texts, tagger.spans(texts))
    ]
    gold_count = sum(len(gold) for _, gold in pairs)
    assert (
        gold_count > 50
        and sum(len(pred & gold) for pred, gold in pairs) > 0.9 * gold_count
    )


def test_detects_full_span_across_window_boundaries(tagger):
    filler = random_text(Random(1), 200)
    phone = "(415) 555-0132"
    starts = range(2 * CORE - 50, 2 * CORE + 40)
    texts = [f"{filler[: start - 2]}a {phone} {filler}" for start in starts]
    assert tagger.spans(texts) == [
        [("phone", start, start + len(phone))] for start in starts
    ]


def test_learns_new_entity_type_from_labelled_snippets():
    def sample_snippet(rng: Random) -> list[tuple[str, str | None]]:
        badge = f"#{rng.randrange(10**5)}X"
        return [
            (random_text(rng, 4) + " ", None),
            (badge, "badge"),
            (" " + random_text(rng, 4), None),
        ]

    spans = train_tagger(["badge"], sample_snippet, steps=60).spans(
        ["wear #4711X today", "nothing"]
    )
    assert spans == [[("badge", 5, 11)], []]


def test_detects_alternative_formats_and_preserves_edge_case_rows(spark, tagger):
    cases = [
        (
            "write to jo [at] example [dot] org please",
            [("jo [at] example [dot] org", True)],
        ),
        (
            "😀 call 415-555-0199 or jo@example.org",
            [("415-555-0199", True), ("jo@example.org", False)],
        ),
        ("the host 10[.]2[.]33[.]4 is down", [("10[.]2[.]33[.]4", True)]),
        ("on 2024-03-05 at 10:30, version 3.11.2 cost $19.99 for 1,250,000 people", []),
        ("order 4111111111111112 is no card", []),
        (random_text(Random(2), 100_000) + " 10.0.0.1", [("10.0.0.1", False)]),
        *[(None, []), ("", [])] * 2,
    ]
    docs = create_df(spark, [(None, text) for text, _ in cases]).withColumn(
        "spans", F.lit("old")
    )
    rows = detect_pii(docs, tagger).collect()
    actual = [
        (r.text, [(r.text[s.start : s.end], s.learned) for s in r.spans]) for r in rows
    ]
    assert actual == cases


def test_query_returns_pattern_span_counts_and_digests(
    spark, small_dir, tagger, monkeypatch
):
    monkeypatch.setattr(queries, "fit_pii_tagger", lambda labelled: tagger)
    results = {
        row.doc_id: row
        for row in queries.query_personal_data(spark, small_dir).collect()
    }
    for doc in stored_rows(small_dir, "documents"):
        spans, row = reference_spans(doc["text"]), results[doc["doc_id"]]
        span_strings = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert set(span_strings) <= set(row.spans.split(","))


def test_empty_table(spark):
    result = detect_pii(create_df(spark, []))
    assert result.collect() == [] and fit_pii_tagger(result) is None
