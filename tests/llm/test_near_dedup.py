"""Test near-duplicate clustering against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_df,
    reference_components,
    random_text,
    shingles,
    with_words_replaced,
    random_words,
)
from zonetrail.llm import chosen_path, confirmation
from zonetrail.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from zonetrail.llm.shingles import shingle_sets


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    sets = {n: shingles(text) for n, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(filter(sets.get, sets), 2)
        if 7 * len(sets[a] & sets[b]) >= 3 * (len(sets[a]) + len(sets[b]))
    ]
    component_ids = reference_components(sets, edges)
    return [
        (n, len(sets[n]), component_ids[n], component_ids[n] == n) for n in sorted(sets)
    ]


def test_shingle_hashing_preserves_set_and_intersection_sizes():
    rng = Random(0)
    fragments = [
        "a",
        "A",
        "É",
        "é",
        "\0",
        "longer than eight",
        " ",
        "\t",
        "\r\n",
        "\x1c",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), 3)]
    unhashed = [shingles(text, 3) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    overlaps = [
        [len(a & b) for a, b in combinations(sets, 2)] for sets in (hashed, unhashed)
    ]
    assert overlaps[0] == overlaps[1] and any(overlaps[0])


def test_higher_recall_requires_more_trees():
    trees = [
        chosen_path.ChosenPathForest(0.75, recall).trees
        for recall in (0.9, 0.995, 0.9999)
    ]
    assert trees == [4, 10, 16] and chosen_path.ChosenPathForest(1.0, 0.999).trees == 1
    with pytest.raises(ValueError):
        chosen_path.ChosenPathForest(0.75, 1.0)


def test_deep_trees_and_multi_block_groups_match_brute_force(
    spark, monkeypatch, as_at_scale
):
    monkeypatch.setattr(chosen_path, "LEAF_SIZE", 40)
    monkeypatch.setattr(confirmation, "BLOCK_DOCUMENTS", 12)
    rng = Random(1)
    base = random_text(rng, 150)
    passage = random_text(rng, 30)
    chain = random_words(rng, 400)
    texts = [with_words_replaced(rng, base, rng.randint(2, 6)) for _ in range(150)]
    texts += [f"{passage} {random_text(rng, 40)}" for _ in range(130)]
    texts += [with_words_replaced(rng, text, 2) for text in texts[-20:]]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 13)]
    texts += texts[::9] * 3
    # Each pair shares exactly 30 of 40 shingles, which is right at the 0.75 Jaccard threshold.
    for words in (random_words(rng, 44) for _ in range(100)):
        texts += [" ".join(words), " ".join(words[:34])]
    rng.shuffle(texts)
    actual = cluster_near_duplicates(create_df(spark, enumerate(texts))).collect()
    assert sorted(actual) == brute_force_clusters(dict(enumerate(texts)))


def test_skips_cross_block_comparisons_for_templated_pages(spark, monkeypatch):
    monkeypatch.setattr(confirmation, "BLOCK_DOCUMENTS", 10)
    rng, row_counts = Random(2), []
    template = random_text(rng, 100)
    texts = [template] + [
        f"{template} page{n} {random_text(rng, n % 2 * 60)}" for n in range(200)
    ]
    original_map_groups = confirmation.map_groups

    def spy_map_groups(tiles, *args):
        row_counts.append(tiles.count())
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(confirmation, "map_groups", spy_map_groups)
    docs = create_df(spark, enumerate(texts))
    group = docs.select(F.lit(0).cast("long").alias("anchor"), "doc_id")
    edges = confirmation.JaccardVerifier(Fraction(3, 4), 5).links(group, docs).collect()
    component_ids = reference_components(range(201), edges)
    assert [n for n in component_ids if component_ids[n] != n] == list(range(1, 201, 2))
    assert sum(row_counts) < 250


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = Random(3)
    long_text = random_text(rng, 200_000)
    words = random_words(rng, 44)
    texts = dict(
        enumerate(
            [
                None,
                None,
                "",
                "",
                " \n",
                "One two",
                "one\tTWO ",
                "two one",
                "É",
                "é",
                "a " * 9,
            ]
            + [
                "a " * 5,
                "a " * 4,
                long_text,
                long_text + " more",
                " ".join(words),
                " ".join(words[:33]),
            ]
        )
    )
    rows = [*texts.items(), (5, "One two"), (7, "zzz"), (None, "one two")]
    extra_cols = dict.fromkeys(
        ["kept", "component_id", "anchor", "node", "sketch"], F.lit("mine")
    )
    docs = create_df(spark, rows).withColumns(extra_cols)
    clusters = cluster_near_duplicates(docs)
    expected = [*brute_force_clusters(texts), (None, 1, None, True)]
    assert sorted(map(tuple, clusters.collect()), key=repr) == sorted(
        expected, key=repr
    )
    deduped = drop_near_duplicates(docs, clusters)
    assert deduped.columns == docs.columns
    kept_ids = [n for n, *_, is_kept in expected if is_kept]
    assert sorted((row.doc_id for row in deduped.collect()), key=repr) == sorted(
        kept_ids, key=repr
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(create_df(spark, [])).collect() == []
