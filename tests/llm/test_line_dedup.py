"""Test suffix arrays and line deduplication against brute-force and expected results."""

from os.path import commonprefix
from random import Random

from pyspark.sql import functions as F

from tests.llm.corpus import create_df
from tests.running import setting
from zonetrail.llm import suffix_array
from zonetrail.llm.line_dedup import remove_repeated_lines

FOOTER = "This footer is long enough to count as a repeat."


def test_suffix_order_lcp_and_repeats_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "SUFFIXES_PER_BLOCK", 9)
    rng = Random(0)
    texts = [rng.choices([0, 1, 2], [6, 3, 1], k=rng.randint(1, 20)) for _ in range(25)]
    long_text = rng.choices([0, 1, 2], k=29)
    texts += [
        long_text,
        [0] * 30,
        long_text[3:],
        texts[0],
        [*long_text[:27], 3, 3],
        [1, 2] * 9,
    ]
    suffixes = sorted((t[p:], n, p) for n, t in enumerate(texts) for p in range(len(t)))
    rows = [(n, p, symbols[0]) for symbols, n, p in suffixes]
    suffix_df = suffix_array.build_suffix_array(
        create_df(spark, rows, "doc_id long, position int, rank long")
    )

    prev_suffixes = [[], *(symbols for symbols, _, _ in suffixes)]
    assert sorted(suffix_array.compute_lcp(suffix_df).collect()) == [
        (index, n, p, len(commonprefix([symbols, prev_suffixes[index]])))
        for index, (symbols, n, p) in enumerate(suffixes)
    ]
    repeats = [
        (
            n,
            p,
            max(
                [0]
                + [
                    len(commonprefix([suffix, s]))
                    for s, *loc in suffixes
                    if loc < [n, p]
                ]
            ),
        )
        for suffix, n, p in suffixes
    ]
    actual = suffix_array.longest_earlier_repeats(suffix_df).collect()
    assert sorted(actual) == sorted(repeat for repeat in repeats if repeat[2])


def test_ranking_distributes_skewed_key_across_partitions(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 5000).otherwise(F.col("id"))
    df = spark.range(30_000).select("id", F.lit(0), skewed_key, F.lit(0).cast("long"))
    df = df.toDF("doc_id", "position", "high", "low")
    with setting(spark, "adaptive.enabled", False), setting(
        spark, "shuffle.partitions", 16
    ):
        ranked = suffix_array.rank_pairs(df, 30_000, "high", "low")
        ranked = ranked.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert ranked.task.value_counts().max() < 5000
    hot_key_rows = ranked[(ranked.doc_id % 3 == 0) | (ranked.doc_id == 5000)]
    assert hot_key_rows["rank"].nunique() == 1 and not hot_key_rows.alone.any()
    other_rows = ranked[ranked.doc_id % 3 > 0].sort_values("doc_id")
    assert other_rows["rank"].is_unique and other_rows["rank"].is_monotonic_increasing


def test_removes_later_duplicate_runs_and_preserves_edge_case_rows(spark):
    short_lines = "\n".join(f"short line {n}" for n in range(4))
    long_line = "é" * 2_000_000
    cases = {
        1: (f"first\n{FOOTER}\nThanks.\n{short_lines}", None, []),
        2: (f"second\n  {FOOTER}\r\nThanks.\nend", "second\nend", [(1, 2)]),
        3: ("third\nThanks.\nshort line 0\nown", None, []),
        4: (
            "own 4\n\n" + short_lines.replace("\n", "\n\n") + "\n",
            "own 4\n\n",
            [(2, 7)],
        ),
        5: (FOOTER, "", [(0, 1)]),
        6: (f"{long_line}\n{long_line}\n{long_line}", long_line, [(1, 2)]),
        7: (None, None, []),
        8: ("", None, []),
        9: ("\n \n", None, []),
        10: (f"{FOOTER}\nbetween\n{FOOTER}", "between", [(0, 1), (2, 1)]),
        None: (FOOTER, None, []),
    }
    rows = [(n, text) for n, (text, _, _) in cases.items()] + [
        (5, FOOTER),
        (3, "z"),
        (3, None),
    ]
    extra_cols = ("removed_runs", "repeats", "cut", "doc", "row", "rank")
    docs = create_df(spark, rows).withColumns(dict.fromkeys(extra_cols, F.lit("mine")))
    result = remove_repeated_lines(docs).collect()
    assert len(result) == len(cases)
    assert {row.doc_id: (row.text, row.removed_runs) for row in result} == {
        n: (text if deduped is None else deduped, runs)
        for n, (text, deduped, runs) in cases.items()
    }
    assert {row[name] for row in result for name in extra_cols[1:]} == {"mine"}


def test_removes_short_boilerplate_but_keeps_single_words_and_rare_repeats(spark):
    notice = "All rights reserved."
    menu = "Home\n\nAbout\nContact"
    texts = {n: f"{menu}\na {n}\nYes.\nb {n}\n {notice}\nTop" for n in range(5)}
    deduped = {n: f"a {n}\nYes.\nb {n}" for n in range(1, 5)}
    texts[5], deduped[5] = f"a 5\n{notice}\nYes.\nHome", "a 5\nYes.\nHome"
    texts |= {n: f"See you.\na {n}\nSee you.\nb {n}" for n in range(6, 10)}
    result = remove_repeated_lines(create_df(spark, texts.items())).collect()
    assert {row.doc_id: row.text for row in result} == texts | deduped
    assert next(row.removed_runs for row in result if row.doc_id == 1) == [
        (0, 4),
        (7, 2),
    ]


def test_keeps_runs_shorter_than_min_lines(spark):
    docs = create_df(spark, [(1, f"a\nb\nc\n{FOOTER}"), (2, f"{FOOTER}\nd\na\nb")])
    result = remove_repeated_lines(docs, min_chars=0, min_lines=2).where("doc_id = 2")
    assert result.first().text == f"{FOOTER}\nd"


def test_empty_table(spark):
    assert remove_repeated_lines(create_df(spark, [])).collect() == []
