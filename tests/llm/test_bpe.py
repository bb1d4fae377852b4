"""Test byte-pair encoding against the tokenizers library and a naive merge implementation."""

import hashlib
import json
import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import create_df, stored_rows
from zonetrail.llm.bpe import Vocabulary, decode_ids, encode_texts
from zonetrail.llm.merges import BOUNDARY, MergeRules
from zonetrail.llm.queries import VOCABULARY_FILE, query_token_digests

BYTE_LEVEL_VOCAB_FILE = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    *(
        "the",
        "Tokens",
        "aaaaaaa",
        "it's",
        "'RE",
        "12",
        "½",
        "...",
        "</w>",
        "<|",
        "ΟΔΟΣ",
        "İ",
        "ẞ",
    ),
    *(
        "e\u0301",
        "\u0301",
        "\u212b",
        "한글",
        "\u1112\u1161",
        "中文",
        "👩‍👩‍👧",
        "\ufeff",
        "\0",
        "ǅ",
    ),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\u180e"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("new_symbols", [range(4), range(3, 12)])
def test_queue_based_merge_matches_naive_merge(new_symbols):
    rng = Random(0)
    for _ in range(300):
        pairs = rng.sample(
            [(a, b) for a in range(5) for b in range(5)], rng.randrange(20)
        )
        rules = {
            pair: (rank, rng.choice(new_symbols)) for rank, pair in enumerate(pairs)
        }
        symbols = [
            BOUNDARY,
            *rng.choices([BOUNDARY, 0, 0, 0, 1, 1, 2, 3], k=40),
            BOUNDARY,
        ]
        tokens = list(symbols)
        while hits := [
            (rules[p], i) for i, p in enumerate(zip(tokens, tokens[1:])) if p in rules
        ]:
            (_, merged), pos = min(hits)
            tokens[pos : pos + 2] = [merged]
        merges = MergeRules([(*pair, new) for pair, (_, new) in rules.items()])
        assert merges.apply(np.array(symbols)).tolist() == tokens


@pytest.mark.parametrize("name", [VOCABULARY_FILE, BYTE_LEVEL_VOCAB_FILE])
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(name):
    rng = Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [
        "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(12)))
        for _ in range(2000)
    ]
    texts += ["ab" * 20_000, "".join(map(chr, range(0x800)))]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    vocabulary = Vocabulary(tokenizer_path(name))
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected
    assert vocabulary.encode(pa.array([""])).to_pylist() == [[]]
    truncated_ids = [ids[1:] for ids in expected]
    decoded = vocabulary.decode(pa.array(truncated_ids)).to_pylist()
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in truncated_ids
    ]


def test_query_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY_FILE))
    expected = []
    for doc in stored_rows(small_dir, "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(query_token_digests(spark, small_dir), expected)


def test_edge_case_rows_round_trip(spark):
    vocabulary = Vocabulary(tokenizer_path(BYTE_LEVEL_VOCAB_FILE))
    texts = [
        None,
        "",
        "twice",
        "twice",
        "".join(EDGE_CASE_STRINGS),
        "Many words, again. " * 100_000,
    ]
    docs = create_df(spark, [(None, text) for text in texts])
    docs = docs.withColumns({"ids": F.lit("old"), "decoded": F.lit(0)})
    decoded = decode_ids(encode_texts(docs, vocabulary), vocabulary).select(
        "text", "decoded"
    )
    assert_same_rows(decoded, [(text, text or "") for text in texts])

    ids_df = create_df(
        spark, [(None,), ([],), ([64, None, -5, 10**6, 65],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids_df, vocabulary).collect()] == [
        "",
        "",
        "ab",
    ]
    assert (
        decode_ids(encode_texts(create_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_unsupported_vocabulary_type(tmp_path):
    file = tmp_path / "tokenizer.json"
    file.write_text(
        json.dumps({"model": {"type": "Unigram"}, "added_tokens": [], "decoder": None})
    )
    with pytest.raises(ValueError, match="not a plain"):
        Vocabulary(str(file))
