"""End-to-end tests for the corpus pipeline, using documents that exercise every stage."""

import os
from random import Random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_df, random_text, with_words_replaced, random_words
from zonetrail.llm.queries import VOCABULARY_FILE

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "removed_runs",
    "given",
    "kept",
    "ids",
    "d",
)


def write_tables(
    spark, data_dir, texts: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    rows = [(n, text, None, "web", text and len(text) or None) for n, text in texts]
    tables = {
        "documents": create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit(7))
        ),
        "labels": create_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_df(spark, items, "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = Random(0)
    item = random_text(rng, 30)
    footer = random_text(rng, 12)
    clean = {n: random_text(rng, 80) for n in range(40)}
    # Synthetic texts, deliberately corrupted to fail the quality filter.
    low_quality = {n: "!! ".join(random_words(rng, 60)).upper() for n in range(40, 60)}
    edge_cases = {
        60: clean[0],
        61: with_words_replaced(rng, clean[1], 1),
        62: f"{random_text(rng, 40)} {item} {random_text(rng, 40)}",
        63: f"{random_text(rng, 80)}\n{footer}",
        64: f"{random_text(rng, 80)}\n{footer}",
        65: None,
        66: "",
        67: random_text(rng, 50_000),
        None: random_text(rng, 80),
    }
    texts = clean | low_quality | edge_cases
    labels = [(n, int(n in clean)) for n in range(60)]
    data_dir = write_tables(
        spark, tmp_path, [*texts.items(), (2, clean[2])], labels, [(0, item)]
    )
    stage_outputs = []
    original_run_stage = corpus_pipeline.run_stage

    def spy_run_stage(*args):
        stage_outputs.append(original_run_stage(*args))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "run_stage", spy_run_stage)
    encoded = corpus_pipeline.run(spark, data_dir).collect()

    ids_by_stage = [
        set(texts),
        *({row.doc_id for row in docs.collect()} for docs in stage_outputs),
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{*low_quality, 65, 66}, {60}, {61}, {62}, set()]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert all(docs.dtypes == input_dtypes for docs in stage_outputs[:-1])

    texts[64] = texts[64].split("\n")[0]
    for row in stage_outputs[-2].collect():
        assert row[1:] == (
            texts[row.doc_id],
            None,
            "web",
            len(row.text),
            *[7] * len(CONFLICTING_COLUMNS),
        )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    assert len(encoded) == len(ids_by_stage[-1])
    for row in encoded:
        assert row.ids == tokenizer.encode(texts[row.doc_id]).ids
        assert (row.n_tokens, row.decoded) == (len(row.ids), tokenizer.decode(row.ids))


def test_detects_benchmark_leak_after_line_dedup_removes_middle_line(spark, tmp_path):
    rng = Random(1)
    middle = random_text(rng, 20)
    item = f"How far does a slow train get in two days?\n{middle}\nName the town."
    texts = [
        (n, f"{random_text(rng, 40)} {item} {random_text(rng, 40)}") for n in (1, 2)
    ]
    texts += [(3, random_text(rng, 80)), (4, f"{random_text(rng, 80)} Name the town.")]
    data_dir = write_tables(spark, tmp_path, texts, [], [(0, item)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduped = corpus_pipeline.run_stage(
        corpus_pipeline.cut_repeated_lines, docs, data_dir
    )
    assert [middle in row.text for row in sorted(deduped.collect())] == [
        True,
        False,
        False,
        False,
    ]
    decontaminated = corpus_pipeline.drop_benchmark_leaks(spark, deduped, data_dir)
    assert {row.doc_id for row in decontaminated.collect()} == {3, 4}


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
