"""Tests for the quality classifier: solver, held-out accuracy, and edge-case input."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    create_df,
    random_text,
    stored_rows,
    random_words,
)
from zonetrail.llm import quality
from zonetrail.llm.quality import (
    fit_examples,
    fit_quality_model,
    indicators,
    score_quality,
)
from zonetrail.llm.queries import query_quality_scores
from zonetrail.llm.tables import sample_labelled_docs, read_training_labels


def repetitive_text(rng: Random) -> str:
    # Synthetic text, deliberately corrupted by repeating each word.
    return " ".join(f"{word} " * 6 for word in random_words(rng, 10))


def test_coordinate_descent_finds_max_margin_hyperplane(monkeypatch):
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-9)
    points = [np.array(point) for point in ([2.0, 0], [5.0, 3], [-2.0, 0], [-4.0, -1])]
    weights, bias = quality.dual_coordinate_descent(
        [np.array([0, 1])] * 4, points.__getitem__, np.array([1, 1, -1, -1]), cost=100
    )
    assert [*weights[:2], bias] == pytest.approx([0.5, 0, 0], abs=1e-6)


def test_indicators_are_scaled_by_log_count_ratios():
    rows = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    model = fit_examples(rows, np.array([1, 1, 0]), cost=1)
    positive_freqs = np.array([3, 2, 1]) / 6
    negative_freqs = np.array([1, 2, 2]) / 5
    assert model.ratios[:4] == pytest.approx(
        [*np.log(positive_freqs / negative_freqs), 0]
    )


def test_features_are_binary_and_independent_of_other_rows():
    texts = ["one two " * 3, "two", "", "one two " * 50]
    batch_features = indicators(pa.array(texts)).to_pylist()
    assert batch_features == [indicators(pa.array([text]))[0].as_py() for text in texts]
    assert batch_features[0] == batch_features[3] and batch_features[2] == []


def test_held_out_labels_are_predicted_and_excluded_from_training(spark, medium_dir):
    scored = {
        row.doc_id: row for row in query_quality_scores(spark, medium_dir).collect()
    }
    assert len(scored) == len(stored_rows(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1) for n, row in scored.items()
    )
    held_out = [
        row
        for row in stored_rows(medium_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    assert (
        np.mean([scored[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.98
    )
    training_labels = read_training_labels(spark, medium_dir, "quality").collect()
    assert not any(scored[row.doc_id].held_out for row in training_labels)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = Random(1)
    examples = [
        (n, random_text(rng, 60) if n % 2 else repetitive_text(rng)) for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(62)] + [(None, 1), (3, None)]
    model = fit_quality_model(
        create_df(spark, [*examples, (60, None)]),
        create_df(spark, labels, LABELS_SCHEMA),
    )

    good_text = random_text(rng, 60)
    texts = [
        good_text,
        good_text,
        random_text(rng, 200_000),
        repetitive_text(rng),
        None,
        "",
        " \n",
    ]
    rows = [(None, text, "old", "old", index) for index, text in enumerate(texts)]
    docs = create_df(
        spark,
        rows,
        "doc_id long, text string, score string, predicted string, label int",
    )
    scored = sorted(score_quality(docs, model).collect(), key=lambda row: row.label)
    assert [row.predicted for row in scored] == [1, 1, 1, 0, 0, 0, 0]
    assert scored[0].score == scored[1].score and {row.score for row in scored[4:]} == {
        0
    }


def test_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = create_df(
        spark, [(1, "b"), (1, "a"), (1, "a"), (2, "c"), (3, "d"), (4, "e"), (5, None)]
    )
    labels = create_df(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, 7), (5, 0), (6, 1)], LABELS_SCHEMA
    )
    sample = sample_labelled_docs(docs, labels, 10).select("doc_id", "text", "label")
    assert sorted(sample.collect()) == [(1, "a", 1), (5, None, 0)]
    assert sample_labelled_docs(docs, labels, 1).count() == 1


def test_training_respects_max_indicators(spark):
    rng = Random(2)
    docs = create_df(spark, [(n, random_text(rng, 50)) for n in range(200)])
    labels = create_df(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    model = fit_quality_model(docs, labels, max_indicators=3000)
    assert 0 < np.count_nonzero(model.ratios) <= 3000


def test_handles_empty_tables_and_single_class(spark):
    model = fit_quality_model(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert model.scores(pa.array(["any words"])).to_pylist() == [0.5]
    assert score_quality(create_df(spark, []), model).collect() == []
    negative_only_model = fit_examples([np.array([1, 2])], np.array([0]), cost=1)
    assert negative_only_model.scores(pa.array(["any words"]))[0].as_py() < 0.5
