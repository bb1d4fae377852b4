"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

Each mention of a term is weighted by the term's weight and by its context: quoted, plain or
addressed to someone. A text's score is the probability that at least one mention in its
highest-scoring window is abusive.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.llm.arrays import mix64, is_run_start
from zonetrail.llm.lexicon import STEM_WILDCARD, MAX_WORD_LENGTH, Lexicon
from zonetrail.llm.mentions import Mentions
from zonetrail.llm.tables import sample_labelled_docs
from zonetrail.llm.texts import (
    Words,
    limit_arrow_batch_size,
    lists_of_structs,
    pieces,
    text_udf,
)
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

THRESHOLD = 0.7
# Mentions are combined within a sliding window, so isolated ones do not accumulate in long texts.
WINDOW_WORDS = 200
MISSPELLING_WEIGHT = 0.8

_STEM_LENGTHS = range(4, 9)
_FORMS_PER_STEM = 3
# Priors: the expected number of terms, and the fraction of a term's occurrences that are in toxic
# texts.
_EXPECTED_TERMS = 100
_TOXIC_USE_RATE = 0.9
_HARMLESS_PER_TERM = 50
_QUOTED, _PLAIN, _ADDRESSED = range(3)
_CONTEXT_STEPS = 20
_CHUNK_BYTES = 1 << 21
_ASSESSMENT_SCHEMA = (
    "score double, "
    "mentions array<struct<start: long, word: string, term: string, quoted: boolean>>"
)


class ContextWeights(NamedTuple):
    """Probability by context that a full-weight term is abusive. Defaults suit curated lexicons."""

    quoted: float = 0.1
    plain: float = 0.65
    addressed: float = 0.95


@dataclass(frozen=True)
class _TermMatches:
    """Term matches in a batch. ``texts`` is the batch size; ``hits`` are batch-wide word offsets."""

    texts: int
    hits: np.ndarray
    row: np.ndarray
    term: np.ndarray
    context: np.ndarray
    strength: np.ndarray

    def scores(self, context_weights: Sequence[float]) -> np.ndarray:
        """Return each text's maximum probability, over all windows, that any mention is abusive."""
        surprisal = -np.log1p(-np.take(context_weights, self.context) * self.strength)
        positions = self.hits + self.row * WINDOW_WORDS
        window_bounds = np.column_stack(
            [
                np.arange(len(positions)),
                positions.searchsorted(positions + WINDOW_WORDS),
            ]
        )
        window_sums = np.add.reduceat(np.append(surprisal, 0), window_bounds.ravel())[
            ::2
        ]
        max_surprisal = np.zeros(self.texts)
        np.maximum.at(max_surprisal, self.row, window_sums)
        return 1 - np.exp(-max_surprisal)


class ToxicityModel:
    """A learned or curated lexicon of lowercase terms and stems (``idiot*``), weighted from 0 to 1.

    A misspelling gets a fraction of its term's weight, ``MISSPELLING_WEIGHT`` by default.
    ``harmless`` is an allowlist of words that never match despite resembling a term, such as
    "closer" for "loser".
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        misspelling_weights: Mapping[str, float] | None = None,
        harmless: Collection[str] = (),
        contexts: ContextWeights = ContextWeights(),
    ):
        self.terms = list(weights)
        self.contexts = contexts
        self._lexicon = Lexicon(self.terms)
        self._weights = np.array(list(weights.values()))
        self._misspelt = np.array(
            [
                (misspelling_weights or {}).get(term, MISSPELLING_WEIGHT)
                for term in weights
            ]
        )
        self._harmless = frozenset(harmless)

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity ``score`` and the term ``mentions`` for each text."""
        mentions, matches = self._examine(texts)
        fields = {
            "start": mentions.start[matches.hits],
            "word": mentions.vocabulary.take(mentions.word[matches.hits]).cast(
                pa.string()
            ),
            "term": pa.array(self.terms, pa.string()).take(matches.term),
            "quoted": matches.context == _QUOTED,
        }
        mention_lists = lists_of_structs(matches.row, len(texts), fields)
        columns = [matches.scores(self.contexts), mention_lists]
        return pa.StructArray.from_arrays(columns, ["score", "mentions"])

    def trial_scores(
        self, texts: pa.Array, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the scores of all texts for each candidate row of context weights."""
        _, matches = self._examine(texts)
        return map(matches.scores, candidates)

    def _examine(self, texts: pa.Array) -> tuple[Mentions, _TermMatches]:
        mentions = Mentions(texts.to_pylist())
        words = mentions.vocabulary.to_pylist()
        closest_terms, edits = self._lexicon.closest(words)
        closest_terms[
            [
                word_id
                for word_id in np.flatnonzero(closest_terms >= 0)
                if words[word_id] in self._harmless
            ]
        ] = -1

        hits = np.flatnonzero((closest_terms >= 0)[mentions.word])
        word_ids = mentions.word[hits]
        term_ids = closest_terms[word_ids]
        context_masks = [mentions.quoted(hits), mentions.addressed(hits)]
        context = np.select(context_masks, [_QUOTED, _ADDRESSED], _PLAIN)
        strength = self._weights[term_ids] * np.where(
            edits[word_ids], self._misspelt[term_ids], 1
        )
        return mentions, _TermMatches(
            len(texts), hits, mentions.row[hits], term_ids, context, strength
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` labelled in ``labels`` (``doc_id``, ``label``).

    Samples at most ``max_examples`` full texts and selects up to ``max_terms`` words and stems that
    are significantly overrepresented in toxic texts (label 1). A term's misspelling weight reflects
    how toxic its fuzzy matches are. Context weights are then fitted on the same sample. If either
    class is missing, the model is empty and scores every text 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample = sample_labelled_docs(docs, labels, max_examples).select("text", "label")
    usage, totals = materialise_and_aggregate(
        sample.mapInArrow(_extract_word_usage, "word string, context long, clean long")
        .groupBy("word")
        .agg(F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.length("word") <= MAX_WORD_LENGTH),
        F.struct(F.count("*"), F.sum("toxic"), F.sum("clean")),
    )
    if not all(totals):
        return ToxicityModel({})
    weights = dict(_select_likely_terms(usage, *totals).take(max_terms))
    fuzzy_matches = materialise(
        _with_closest_term(usage, list(weights)).filter("term != word")
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    misspelling_weights = fuzzy_matches.groupBy("term").agg(
        (toxic + MISSPELLING_WEIGHT) / (toxic + clean + 1)
    )
    harmless = fuzzy_matches.filter("clean > toxic").orderBy(F.desc("clean"), "word")
    model = ToxicityModel(
        weights,
        dict(misspelling_weights.collect()),
        [row["word"] for row in harmless.take(_HARMLESS_PER_TERM * max_terms)],
    )
    model.contexts = _fit_context_weights(sample, model)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``mentions`` to every row.

    With the default context weights and threshold, a text is flagged by one term addressed to
    someone, or by two terms close together. Scoring uses the full ``text`` and no other column;
    null or empty text scores 0. Duplicate rows are preserved, and existing columns with the output
    names are overwritten. No shuffle is required.
    """
    scored = docs.withColumn(
        "score", text_udf(model.assess, _ASSESSMENT_SCHEMA, _CHUNK_BYTES)("text")
    )
    score = F.col("score.score")
    mentions = F.col("score.mentions")
    predicted = (score >= threshold).cast("int")
    return scored.withColumns(
        {"score": score, "predicted": predicted, "mentions": mentions}
    )


def _extract_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each unquoted word's ``context`` hashes in toxic texts and its count in clean texts.

    A context is the pair of adjacent words. Counting distinct contexts rather than occurrences
    prevents rare words in a heavily duplicated toxic text from being selected as terms.
    """
    for batch in batches:
        for row_slice in pieces(batch["text"], _CHUNK_BYTES):
            mentions = Mentions(batch["text"][row_slice].fill_null("").to_pylist())
            positions = np.arange(len(mentions.word))
            unquoted = positions[~mentions.quoted(positions)]
            if not len(unquoted):
                continue
            hashes = np.append(Words(mentions.vocabulary).hashes(), np.uint64(0))
            prev_hashes, next_hashes = (
                hashes[mentions.neighbours(unquoted, offset)] for offset in (-1, 1)
            )
            occurrences = [
                mentions.word[unquoted],
                (mix64(prev_hashes) + next_hashes).view(np.int64),
                mentions.row[unquoted],
            ]
            occurrences = np.array(occurrences)[:, np.lexsort(occurrences)]
            word_ids, context_hashes, rows = occurrences[:, is_run_start(*occurrences)]

            is_toxic = batch["label"][row_slice].to_numpy()[rows] == 1
            clean_counts = np.bincount(word_ids[~is_toxic])
            counts = np.append(
                np.zeros(is_toxic.sum(), dtype=np.int64), clean_counts[clean_counts > 0]
            )
            words = mentions.vocabulary.take(
                np.append(word_ids[is_toxic], np.flatnonzero(clean_counts))
            )
            contexts = pa.array(
                np.resize(context_hashes[is_toxic], len(counts)), mask=counts > 0
            )
            columns = {
                "word": words.cast(pa.string()),
                "context": contexts,
                "clean": counts,
            }
            yield pa.record_batch(columns)


def _select_likely_terms(
    usage: DataFrame, vocab_size: int, toxic_total: int, clean_total: int
) -> DataFrame:
    """Return ``term`` and ``weight`` of words and stems with positive log-odds, highest weight first."""
    stems = (
        usage.withColumn("length", F.explode(F.lit(list(_STEM_LENGTHS))))
        .filter(F.length("word") >= F.col("length"))
        .groupBy(F.concat(F.left("word", "length"), F.lit(STEM_WILDCARD)).alias("word"))
        .agg(
            F.sum("toxic"),
            F.sum("clean"),
            F.count_if(F.expr("toxic > clean")).alias("forms"),
        )
        .filter(F.col("forms") >= _FORMS_PER_STEM)
        .drop("forms")
    )
    base_rate = toxic_total / (toxic_total + clean_total)
    term_rate = base_rate + _TOXIC_USE_RATE * (1 - base_rate)
    toxic, clean = F.col("toxic"), F.col("clean")
    log_odds = (
        math.log(_EXPECTED_TERMS / (vocab_size + _EXPECTED_TERMS))
        + toxic * math.log(term_rate / base_rate)
        + clean * math.log(1 - _TOXIC_USE_RATE)
    )
    weight = (toxic + 1) / (toxic + clean + 2) / (1 + F.exp(-log_odds))
    likely_terms = (
        usage.union(stems)
        .filter(log_odds > 0)
        .select("word", weight)
        .toDF("term", "weight")
    )
    return likely_terms.orderBy(F.desc("weight"), "term")


def _fit_context_weights(sample: DataFrame, model: ToxicityModel) -> ContextWeights:
    """Grid-search for the increasing weights that best separate the classes at ``THRESHOLD``.

    Uses a ramp loss: zero beyond the margin on the correct side, and capped at 2 for robustness to
    label noise. A small penalty favours evenly spaced weights, which determines the weight of any
    context absent from the sample.
    """
    candidates = (
        np.array(list(combinations(range(1, _CONTEXT_STEPS), 3))) / _CONTEXT_STEPS
    )
    margin = (1 - THRESHOLD) / 2

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in pieces(batch["text"], _CHUNK_BYTES):
                signed_labels = 2 * batch["label"][row_slice].to_numpy() - 1
                loss = [
                    np.clip(
                        1 - signed_labels * (scores - THRESHOLD) / margin, 0, 2
                    ).sum()
                    for scores in model.trial_scores(
                        batch["text"][row_slice].fill_null(""), candidates
                    )
                ]
                yield pa.record_batch({"candidate": np.arange(len(loss)), "loss": loss})

    partial_losses = sample.mapInArrow(compute_losses, "candidate long, loss double")
    totals = (
        partial_losses.groupBy("candidate").agg(F.sum("loss").alias("loss")).toArrow()
    )
    penalty = np.square(candidates - [0.25, 0.5, 0.75]).sum(axis=1)
    loss = totals.sort_by("candidate")["loss"].to_numpy() + penalty
    # Round so that floating-point summation order does not affect tie-breaking.
    return ContextWeights(*candidates[loss.round(6).argmin()].tolist())


def _with_closest_term(usage: DataFrame, terms: list[str]) -> DataFrame:
    lexicon = Lexicon(terms)
    term_array = pa.array(terms, pa.string())

    def find_closest_terms(words: pa.Array) -> pa.Array:
        term_ids, _ = lexicon.closest(words.to_pylist())
        return term_array.take(pa.array(term_ids, mask=term_ids < 0))

    return usage.withColumn(
        "term", text_udf(find_closest_terms, "string", _CHUNK_BYTES)("word")
    )
