"""Synthetic text, small tables and reference implementations for testing corpus operators."""

import re
import string
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonetrail.definitions import load_sql_definition

DOCS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, label int"
PAGES_SCHEMA = "page_id long, url string, html string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouü"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql_definition(name: str, data_dir: str, table: str) -> list[tuple]:
    """Run a single-table SQL definition in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").to_view(table)
        return connection.sql(load_sql_definition(name)).fetchall()


def random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def with_words_replaced(rng: Random, text: str, count: int) -> str:
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), count), random_words(rng, count)
    ):
        words[index] = word
    return " ".join(words)


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_components(vertices: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each vertex to the smallest vertex in its connected component, using set unions."""
    component = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if component[src] is not component[dst]:
            merged = component[src] | component[dst]
            component.update(dict.fromkeys(merged, merged))
    return {vertex: min(members) for vertex, members in component.items()}


def edit_distances(pattern: str, text: str, anywhere: bool = False) -> list[int]:
    """Return the Levenshtein distance from ``pattern`` to each prefix of ``text``.

    If ``anywhere`` is true, use the best-matching suffix of each prefix (substring matching).
    """
    row = [0 if anywhere else length for length in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row
