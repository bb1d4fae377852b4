"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file."""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonetrail.llm.arrays import run_slices
from zonetrail.llm.merges import BOUNDARY, MergeRules
from zonetrail.llm.texts import BATCH_BYTES, text_udf

# Large enough to hold a full batch, so each distinct word in the batch is encoded only once.
_CHUNK_BYTES = BATCH_BYTES * 5 // 4
_TOKENS_PER_BATCH = 1 << 18
# The two common pre-tokenizer patterns: the first drops whitespace, the second preserves it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Unicode versions agree on Latin characters but can differ outside that range.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{24F}]"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_STRING_LISTS = pa.list_(pa.string())
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_IN_ADDED_TOKENS = ("single_word", "lstrip", "rstrip", "normalized")

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]


class Vocabulary:
    """A byte-level BPE vocabulary with an optional end-of-word suffix. Other types are rejected.

    The file is read once on the driver and the vocabulary is shipped with the tasks. The file's
    truncation, padding and post-processing settings are ignored.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_IN_ADDED_TOKENS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._words = _PreTokenizer(config)
        self._inner, self._final = (
            np.array(
                [vocab[char + ending] for char in _BYTE_TO_UNICODE], dtype=np.int32
            )
            for ending in ("", suffix)
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        self._decodes_bytes = decoder is not None
        unicode_to_byte = {char: byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
        id_to_bytes = {
            token_id: (
                bytes(map(unicode_to_byte.get, token))
                if self._decodes_bytes
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token_id: token.encode() for token, token_id in self._added.items()}
        self._strings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        parts = pa.array(
            map(self._added_pattern.split, texts.to_pylist()), _STRING_LISTS
        )
        return _encode_deduplicated(parts, self._encode_parts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.concat_arrays(
            self._join(id_lists[batch])
            for batch in run_slices(ends // _TOKENS_PER_BATCH)
        )

    def _join(self, id_lists: pa.Array) -> pa.Array:
        ids = np.clip(
            id_lists.flatten().fill_null(-1).to_numpy(), -1, len(self._strings)
        )
        in_vocab = np.append(self._strings.is_valid(), False)[ids]
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets = np.append(0, ends - np.searchsorted(np.flatnonzero(~in_vocab), ends))
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._strings.take(ids[in_vocab])
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined])

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Map added tokens directly to their IDs and BPE-encode the text between them."""
        added_idx = pc.index_in(parts, pa.array(list(self._added), pa.string()))
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        bpe_ids = _encode_deduplicated(
            self._words.chunks(parts),
            lambda chunks: _encode_deduplicated(
                self._words.find(chunks), self._encode_words
            ),
        )
        return pc.coalesce(added_ids.take(added_idx), bpe_ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_bytes = np.frombuffer("".join(words.to_pylist()).encode(), dtype=np.uint8)
        ends = np.cumsum(pc.binary_length(words).to_numpy())
        symbols = self._inner[word_bytes]
        symbols[ends - 1] = self._final[word_bytes[ends - 1]]
        ids = self._merges.apply(np.insert(symbols, np.append(0, ends), BOUNDARY))
        offsets = np.flatnonzero(ids == BOUNDARY) - np.arange(len(words) + 1)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[ids != BOUNDARY])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``ids`` column with the token IDs of the full ``text``.

    Null or empty text produces no tokens. Special tokens are not inserted, but any that appear
    literally in the text map to their own IDs. Preserves all rows and does not shuffle.
    """
    return docs.withColumn(
        "ids", text_udf(vocabulary.encode, "array<int>", _CHUNK_BYTES)("text")
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``.

    If the tokenizer config has a byte-level decoder, tokens are converted back to the original
    bytes. Otherwise they are joined as is, separated by spaces. Null and unknown IDs are skipped,
    and a null list decodes to an empty string.
    """
    decode_udf = F.arrow_udf(lambda id_lists: vocabulary.decode(id_lists), "string")
    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` so each task uses one Python worker, not two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    result_col = text_udf(
        encode_and_decode, "ids array<int>, decoded string", _CHUNK_BYTES
    )("text")
    fields = {name: F.col("ids")[name] for name in ("ids", "decoded")}
    return docs.withColumn("ids", result_col).withColumns(fields)


class _PreTokenizer:
    """Normalises text and splits it into words according to the tokenizer config.

    The splits must match those the model was trained on, so non-Latin text is delegated to the
    tokenizers library and its Unicode tables.
    """

    def __init__(self, config: dict):
        self._pattern = regex.compile(
            _word_pattern(_get_sequence_steps(config["pre_tokenizer"]))
        )
        self._drops_white_space = self._pattern.pattern == _WORD_PATTERN
        self._normalisers = [
            _build_normaliser(step)
            for step in _get_sequence_steps(config["normalizer"])
            if not (self._drops_white_space and step == _COLLAPSE_WHITESPACE)
        ]
        empty_vocab_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._library_steps = tokenizer.normalizer, tokenizer.pre_tokenizer

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks that can be normalised and pre-tokenized independently."""
        if self._drops_white_space:
            return pc.ascii_split_whitespace(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )

    def find(self, chunks: pa.Array) -> pa.ListArray:
        """Normalise each chunk and split it into words."""
        normalised = texts = chunks.to_pylist()
        for normalise in self._normalisers:
            normalised = map(normalise, normalised)
        non_latin_mask = pc.match_substring_regex(
            chunks, _NON_LATIN_PATTERN
        ).to_pylist()
        words = (
            (
                self._find_as_library(text)
                if has_non_latin
                else self._pattern.findall(normalised_text)
            )
            for text, normalised_text, has_non_latin in zip(
                texts, normalised, non_latin_mask
            )
        )
        return pa.array(words, _STRING_LISTS)

    def _find_as_library(self, text: str) -> list[str]:
        normaliser, pre_tokenizer = self._library_steps
        text = normaliser.normalize_str(text) if normaliser else text
        return [
            text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
        ]


def _encode_deduplicated(
    lists: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Encode each distinct value once, then concatenate the token IDs within each list."""
    values = lists.values.dictionary_encode()
    ids = encode(values.dictionary).take(values.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def _get_sequence_steps(step: dict | None) -> list[dict]:
    if step is None or step["type"] != "Sequence":
        return [step] if step else []
    return step.get("normalizers") or step.get("pretokenizers") or []


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Lowercase per character, bypassing the final-sigma rule in str.lower().
            return lambda text: text.replace("Σ", "σ").lower()
    raise ValueError(f"unsupported normaliser: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported way to find words: {steps}")
