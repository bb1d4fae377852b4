"""Tests for exact top-k search against a brute-force reference."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import run_sql_definition, create_df
from zonetrail.llm import top_k
from zonetrail.llm.queries import query_top_inner_products
from zonetrail.llm.top_k import (
    quantise_embeddings,
    threshold_search,
    top_inner_products,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("largest", [1, 50, 2**40])
def test_early_termination_preserves_tie_order(largest):
    rng = np.random.default_rng(largest)
    for _ in range(200):
        num_vectors, dim, k = rng.integers([1, 0, 1], [60, 4, 8]).tolist()
        vectors = rng.integers(-largest, largest + 1, (num_vectors, dim))
        queries = rng.integers(-largest, largest + 1, (rng.integers(1, 4), dim))
        rows, scores, _ = threshold_search(queries, vectors, k)
        for actual, all_scores in zip(
            zip(rows, scores), queries.astype("O") @ vectors.T
        ):
            expected = sorted(enumerate(all_scores), key=lambda pair: -pair[1])[:k]
            assert list(zip(*actual)) == expected


def test_prunes_most_vectors_in_low_dimensions():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    assert threshold_search(vectors[:20], vectors, 10)[2] < len(vectors) / 4


def test_query_matches_sql_definition(spark, large_dir):
    expected = run_sql_definition("top_inner_products", large_dir, "embeddings")
    assert_same_rows(query_top_inner_products(spark, large_dir), expected)


def test_handles_edge_case_vectors_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "COMPONENTS_PER_BLOCK", 60)
    rng = Random(0)
    valid = [[rng.randint(-4, 4) / 4 for _ in range(3)] for _ in range(30)]
    valid += [[1.0, 1.0, 1.0]] * 20 + [[0.0] * 3, [], [2.0], [-(2**-12)] * 5]
    invalid = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]]
    rows = [*enumerate(valid + invalid), (None, [9.0]), (0, valid[0]), (1, [9.0])]
    colliding_columns = dict.fromkeys(["row", "column", "score", "rank"], F.lit("mine"))
    vectors = quantise_embeddings(
        create_df(spark, rows, EMBEDDINGS_SCHEMA)
    ).withColumns(colliding_columns)

    quantised = [[math.floor(1024 * x) for x in vector] for vector in valid]
    expected = []
    for query_id, query in enumerate(quantised):
        scores = [
            (n, sum(map(math.prod, zip(query, other))))
            for n, other in enumerate(quantised)
        ]
        del scores[query_id]
        top_matches = sorted(scores, key=lambda pair: -pair[1])[:4]
        expected += [
            (query_id, rank, *pair) for rank, pair in enumerate(top_matches, start=1)
        ]
    assert_same_rows(top_inner_products(vectors, vectors, k=4), expected)


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    pair_df = quantise_embeddings(
        create_df(spark, [(1, [1.0]), (2, [-1e30])], EMBEDDINGS_SCHEMA)
    )
    assert_same_rows(
        top_inner_products(pair_df, pair_df), [(1, 1, 2, -(2**63)), (2, 1, 1, -(2**63))]
    )
    empty_df = quantise_embeddings(create_df(spark, [], EMBEDDINGS_SCHEMA))
    assert (
        top_inner_products(pair_df, empty_df).collect()
        == top_inner_products(empty_df, pair_df).collect()
        == []
    )
