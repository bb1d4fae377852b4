"""Test benchmark leak detection against brute-force alignment of every passage and text."""

import re
from dataclasses import replace
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import edit_distances, create_df, random_text, stored_rows
from zonetrail.llm import decontamination, qgram_filter
from zonetrail.llm.decontamination import drop_contaminated, find_leaks
from zonetrail.llm.qgram_filter import MatchSettings, PassageIndex
from zonetrail.llm.queries import query_benchmark_leaks

ITEMS_SCHEMA = "item_id long, text string"


def normalise_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def reference_passage_edits(item: str, text: str, settings: MatchSettings) -> list[int]:
    """Return the edit distance of each item passage that matches within the error threshold."""
    item, text = normalise_text(item), normalise_text(text)
    size = min(len(item), settings.passage_chars)
    max_edits = min(int(size * settings.error_rate), size // settings.q - 1)
    starts = {*range(0, len(item) - size, settings.stride), len(item) - size}
    edits = (
        min(edit_distances(item[s : s + size], text, anywhere=True)) for s in starts
    )
    return [
        count for count in edits if count <= max_edits and size >= settings.min_chars
    ]


@pytest.mark.parametrize(
    ("seed", "letters"), [(0, "abcdefgH ."), (1, "ab "), (2, "aaaaaaaab")]
)
def test_qgram_filter_and_banded_alignment_match_brute_force(
    monkeypatch, seed, letters
):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", 2000)
    monkeypatch.setattr(qgram_filter, "ALIGNMENTS_AT_ONCE", 100)
    rng = Random(seed)
    settings = MatchSettings(25, stride=6, error_rate=0.2, q=3, min_chars=8)

    def random_string(length: int) -> str:
        return "".join(rng.choices(letters, k=length))

    items, texts = [random_string(length) for length in (0, 5, 9, 16, 25, 33, 50)], []
    for _ in range(60):
        copy = rng.choice(items)
        for _ in range(rng.randrange(8)):
            pos = rng.randint(0, len(copy))
            copy = (
                copy[:pos]
                + random_string(rng.randrange(2))
                + copy[pos + rng.randrange(2) :]
            )
        split_pos = rng.choice([0, rng.randint(0, len(copy))])
        texts += [
            copy[:split_pos],
            copy[split_pos:] + random_string(rng.choice([0, 10])),
        ]
    expected = [
        (row, item_index, len(edits), min(edits))
        for row, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (edits := reference_passage_edits(item, text, settings))
    ]
    matches = (
        PassageIndex(items, settings)
        .find(texts)
        .select(["row", "item", "passages", "edits"])
    )
    assert sorted(zip(*matches.to_pydict().values())) == expected
    assert len(expected) > 20


@pytest.mark.parametrize("seed", range(3))
def test_passage_excerpt_and_quote_detection_matches_brute_force(monkeypatch, seed):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", 500)
    rng = Random(seed)
    passage_cfg, excerpt_cfg = (
        MatchSettings(size, 5, 0.1, q=3, min_chars=8) for size in (40, 24)
    )
    settings = replace(passage_cfg, excerpt_chars=24, excerpt_stride=5, quote_words=3)
    items = [
        normalise_text("".join(rng.choices("abcd ", k=size)))
        for size in (70, 0, 6, 20, 35, 55)
    ]
    texts = []
    for item in rng.choices(items, k=50):
        # Synthetic excerpts, deliberately corrupted with random edits.
        excerpt = item[rng.randint(0, len(item) // 2) :][: rng.randint(8, 60)]
        edited = (rng.choices([c, "", "x", c + "x"], [60, 1, 1, 1])[0] for c in excerpt)
        texts.append("".join(edited))
    expected = []
    for (row, text), (item_index, item) in product(enumerate(texts), enumerate(items)):
        edits = reference_passage_edits(item, text, passage_cfg)
        edits += (
            reference_passage_edits(item, text, excerpt_cfg) if len(item) > 24 else []
        )
        words = item.split()
        spans = combinations(range(len(words) + 1), 2)
        quotes = (
            " ".join(words[start:end]) for start, end in spans if end - start >= 3
        )
        has_quote = any(
            len(quote) >= 8 and quote in normalise_text(text) for quote in quotes
        )
        if edits or has_quote:
            expected.append((row, item_index, len(edits)))
    matches = (
        PassageIndex(items, settings).find(texts).select(["row", "item", "passages"])
    )
    assert sorted(zip(*matches.to_pydict().values())) == expected
    assert {bool(passages) for *_, passages in expected} == {False, True}


def test_detects_eight_word_quotes_and_ignores_five_word_quotes():
    words = "If a car goes ten miles in one hour how far does it get in two days and a half".split()
    index = PassageIndex([" ".join(words * 2)], MatchSettings())
    for count, should_match in ((8, True), (5, False)):
        quotes = [" ".join(words[n : n + count]) for n in range(len(words) - count + 1)]
        quotes = [quote for quote in quotes if len(quote) >= 30 or not should_match]
        matches = index.find([f"1234 {quote} 5678" for quote in quotes])
        assert quotes and matches["row"].to_pylist() == list(
            range(len(quotes) * should_match)
        )


def test_detects_edited_excerpts_and_copies_with_consecutive_edits():
    item = random_text(Random(5), 30).replace(" ", "")[:80]
    # Deliberately corrupted copies of a synthetic item.
    texts = [item[11:30] + "00" + item[32:63], item[:36] + "0" * 8 + item[44:]]
    assert PassageIndex([item], MatchSettings()).find(texts)["edits"].to_pylist() == [
        2,
        8,
    ]


def test_query_finds_all_exact_copies_with_few_extra_matches(spark, medium_dir):
    items = stored_rows(medium_dir, "benchmark")
    docs = stored_rows(medium_dir, "documents")
    copies = {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    }
    leaks = set(
        query_benchmark_leaks(spark, medium_dir).select("doc_id", "item_id").collect()
    )
    assert copies and copies <= leaks and len(leaks) < 1.2 * len(copies)


def test_handles_edge_case_rows_with_sharded_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 200)
    rng = Random(3)
    question = "Which river flows through the oldest city of the northern province"
    item = random_text(rng, 60)
    filler = random_text(rng, 200_000)
    items = [
        (1, question + "?"),
        (1, question + "?"),
        (None, item),
        (3, None),
        (4, ""),
        (5, "Yes"),
    ]
    reworded = question.upper().replace("OLDEST", "ELDEST").replace(" ", ",\n")
    contaminated = [
        (1, f"{filler} {question}"),
        (None, reworded),
        (3, f"😀 {item}"),
        (3, f"😀 {item}"),
    ]
    clean = [
        (4, None),
        (5, ""),
        (6, "Yes, " + question[:35]),
        (7, question[35:]),
        (3, "other"),
    ]
    docs = create_df(spark, contaminated + clean).withColumns(
        {"leaks": F.lit(0), "item_id": F.lit(0)}
    )
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    assert_same_rows(
        find_leaks(docs, benchmark),
        [
            (1, 1, len(filler) + 1, len(contaminated[0][1]), 0, 1.0),
            (None, 1, 0, len(reworded), 1, 1.0),
        ]
        + [(3, None, 2, 2 + len(item), 0, 1.0)] * 2,
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark), [(*row, 0, 0) for row in clean]
    )


def test_empty_tables(spark):
    rows = [(1, random_text(Random(4), 30))]
    assert (
        find_leaks(create_df(spark, []), create_df(spark, rows, ITEMS_SCHEMA)).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_df(spark, rows), create_df(spark, [], ITEMS_SCHEMA)
        ).collect()
        == rows
    )
