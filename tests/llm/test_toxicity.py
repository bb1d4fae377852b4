"""Tests for toxicity scoring: lexicon automata, context handling, and held-out accuracy.

All insults and conversations here are synthetic test data.
"""

from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    edit_distances,
    create_df,
    random_text,
    stored_rows,
)
from zonetrail.llm.lexicon import Lexicon
from zonetrail.llm.queries import query_toxicity_scores
from zonetrail.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

CURATED_MODEL = ToxicityModel(
    {"idiot": 1, "loser": 1, "worthless": 1, "moron*": 1}, harmless=["closer"]
)


def test_automata_match_reference_edit_distances():
    rng = Random(0)

    def generate_unique_words(count: int) -> list[str]:
        samples = (
            "".join(rng.choices("abé", k=rng.randint(1, 11))) for _ in range(count)
        )
        return list(dict.fromkeys(samples))

    def get_match_distance(term: str, word: str) -> int | None:
        if term.endswith("*"):
            return 0 if word.startswith(term[:-1]) else None
        edits = edit_distances(term, word)[-1]
        return edits if edits <= (len(term) >= 5) + (len(term) >= 9) else None

    terms = [*generate_unique_words(40), "abba*", "a" * 62]
    words = [*generate_unique_words(600), "", "xyz", "a" * 63]
    distances = (
        [(get_match_distance(term, word), n) for n, term in enumerate(terms)]
        for word in words
    )
    expected = [
        min((pair for pair in row if pair[0] is not None), default=None)
        for row in distances
    ]
    actual = zip(*Lexicon(terms).closest(words))
    assert [(edits, term) if term >= 0 else None for term, edits in actual] == expected
    assert {pair[0] for pair in expected if pair} == {0, 1, 2}


@pytest.mark.parametrize(
    ("text", "abusive"),
    [
        ("You IDIOT!", True),
        ("you are wurthles", True),
        ("What an id1ot, and what a looser.", True),
        ("Morons, all of them. Moronic.", True),
        ('The sign read "you idiot, you worthless loser" and was taken down.', False),
        ("Das Schild: „you idiot, you loser“.", False),
        ("> you worthless idiot\nPlease keep this forum civil.", False),
        ("Somebody called you an idiot, I hear.", False),
        ('"Fine." Now go away, you idiot.', True),
        ("Come closer, you there, closer.", False),
        (
            "The loser of the match. "
            + "More words. " * 200
            + "The idiot of the novel.",
            False,
        ),
    ],
)
def test_context_distinguishes_abuse_from_quotation(text, abusive):
    batched_result = CURATED_MODEL.assess(
        pa.array(['you said "idiot', text, 'you" loser'])
    )[1]
    assert batched_result == CURATED_MODEL.assess(pa.array([text]))[0]
    assert (batched_result["score"].as_py() >= 0.7) == abusive


def test_held_out_labels_are_predicted(spark, large_dir):
    scored = {
        row.doc_id: row for row in query_toxicity_scores(spark, large_dir).collect()
    }
    held_out = [
        row
        for row in stored_rows(large_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in held_out if row["toxic"]}
    flagged_ids = {row["doc_id"] for row in held_out if scored[row["doc_id"]].predicted}
    assert len(toxic_ids & flagged_ids) > 0.9 * max(len(toxic_ids), len(flagged_ids))
    assert all(0 <= row.score <= 1 for row in scored.values())


def test_duplicates_and_quotations_do_not_bias_lexicon(spark):
    rng = Random(1)
    toxic = [f"{random_text(rng, 20)} nitwit {random_text(rng, 20)}" for _ in range(12)]
    clean = [f'{random_text(rng, 40)} "nitwit" outwit nitwin' for _ in range(150)]
    texts = [*toxic, *[toxic[0]] * 40, None, "", *clean]
    labels = create_df(
        spark, [(n, int(n < 53)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity_model(create_df(spark, enumerate(texts)), labels)
    assert model.terms[0] == "nitwit" and not set(model.terms[1:]) & set(
        toxic[0].split()[:3]
    )
    results = model.assess(
        pa.array(["you nitwit", "you nitwin", toxic[0].replace("nitwit", "")])
    )
    assert [score >= 0.7 for score in results.field("score").to_pylist()] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("plain_use_is_toxic", [False, True])
def test_context_weights_are_learned_from_labels(spark, plain_use_is_toxic):
    rng = Random(3)
    phrase_specs = [
        ("you nitwit", 1, 60),
        ("nitwit", int(plain_use_is_toxic), 8),
        ('"nitwit"', 0, 20),
    ]
    examples = [
        (f"{random_text(rng, 20)} {phrase} {random_text(rng, 20)}", label)
        for phrase, label, count in [*phrase_specs, ("", 0, 200)]
        for _ in range(count)
    ]
    texts, labels = map(enumerate, zip(*examples))
    model = fit_toxicity_model(
        create_df(spark, texts), create_df(spark, labels, LABELS_SCHEMA)
    )
    results = model.assess(pa.array(["you nitwit", "a nitwit", '"nitwit"']))
    flagged = [score >= 0.7 for score in results.field("score").to_pylist()]
    assert flagged == [True, plain_use_is_toxic, False]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = random_text(Random(2), 200_000)
    texts = [
        None,
        "",
        "?!",
        "x" * 500,
        "😀 you idi0t",
        "😀 you idi0t",
        f"{long_text} you idiot",
    ]
    rows = [(None, text, "old", "old", index) for index, text in enumerate(texts)]
    docs = create_df(
        spark, rows, "doc_id long, text string, score string, mentions string, word int"
    )
    scored = sorted(
        score_toxicity(docs, CURATED_MODEL).collect(), key=lambda row: row.word
    )
    assert [row.score for row in scored] == pytest.approx(
        [0, 0, 0, 0, 0.76, 0.76, 0.95]
    )
    assert [row.predicted for row in scored] == [0, 0, 0, 0, 1, 1, 1]
    assert scored[4].mentions == [(6, "idi0t", "idiot", False)]


def test_empty_tables(spark):
    model = fit_toxicity_model(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert model.assess(pa.array(["you idiot", ""])).field("score").to_pylist() == [
        0,
        0,
    ]
    assert CURATED_MODEL.assess(pa.array([""])).to_pylist() == [
        {"score": 0, "mentions": []}
    ]
    assert score_toxicity(create_df(spark, []), model).collect() == []
