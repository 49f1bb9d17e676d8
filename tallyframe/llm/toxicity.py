"""Detect toxic passages as maximal-scoring segments of word log-odds.

1. Each word is scored by its log-odds of occurring in a toxic versus a clean document, smoothed by
   Dirichlet priors (Monroe et al. 2008). A word's prior is informed by other words with the same
   stem, so rare and unseen variants of an insult also count. Uninformative words share a slightly
   negative default score, so a passage ends where toxic words become sparse.
2. One linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa 1999).
3. A clean text of n words contains about K * n * exp(-S) segments that score S or more (Karlin and
   Altschul 1990). This gives a significance test for passages that accounts for text length.
4. Evidence is summed over a document's passages and mapped to a score by logistic regression.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyframe.functions.columns import column, unique_column_name
from tallyframe.llm.support import tokens
from tallyframe.llm.support.text import sanitize_utf8
from tallyframe.llm.support.workers import prepare_workers
from tallyframe.storage.scratch import materialize, scratch_scope

_PREDICTION_SCHEMA = (
    "score double, evidence double, "
    "passages array<struct<start int, end int, log_odds double, e_value double>>"
)
# K is estimated from the segments in clean texts that reach this score by chance.
_TAIL_START = 2.0
# A word must be at least twice as common in toxic texts to get its own score.
_MIN_LOG_ODDS = math.log(2)
# Examples with the same minimum hash over n-grams of this size are treated as duplicates.
_DEDUP_NGRAM_SIZE = 5
# Truncating to five characters approximates stemming in most alphabets (McNamee et al. 2009).
_STEM_CHARACTERS = 5


@dataclass(frozen=True)
class WordOdds:
    """Document frequencies of informative words. Count arrays have a toxic and a clean row."""

    words: pd.Index
    """Word and stem hashes. A stem is the fallback for its out-of-vocabulary words."""
    counts: np.ndarray
    stem_counts: np.ndarray
    toxic_total: int
    clean_total: int
    prior: float
    min_z: float

    def locate(self, words: tokens.Words) -> np.ndarray:
        """Return each word's index in `scores`, falling back to its stem, then to the last entry."""
        indices = self.words.get_indexer(words.hashes())
        return np.where(
            indices >= 0, indices, self.words.get_indexer(_stem_hashes(words))
        )

    def scores(self, less_toxic: int = 0, less_clean: int = 0) -> np.ndarray:
        """Return the log-odds of each word, followed by the default score for all other words.

        Set `less_toxic` or `less_clean` to 1 for leave-one-out scoring of an example in that class.
        """
        if not (self.toxic_total and self.clean_total):
            return np.zeros(len(self.words) + 1)
        totals = np.array([[self.toxic_total], [self.clean_total]])
        class_proportions = totals / totals.sum()
        held_out = np.array([[less_toxic], [less_clean]])
        word_counts, stem_counts = (
            (n - held_out).clip(min=0) for n in (self.counts, self.stem_counts)
        )

        has_significant_stem = self._is_clear(stem_counts, class_proportions)
        prior_counts = (
            stem_counts - word_counts
        ) * has_significant_stem + self.prior * class_proportions
        log_odds = _log_ratio(
            (word_counts + self.prior * prior_counts / prior_counts.sum(axis=0))
            / totals
        )
        is_informative = (
            has_significant_stem | self._is_clear(word_counts, class_proportions)
        ) & (log_odds >= _MIN_LOG_ODDS)
        background_rates = 1 - word_counts[:, is_informative].sum(
            axis=1, keepdims=True
        ) / (totals + 1)
        default_score = _log_ratio(background_rates).clip(max=0)
        return np.append(
            np.where(is_informative, log_odds, default_score), default_score
        )

    def _is_clear(
        self, counts: np.ndarray, class_proportions: np.ndarray
    ) -> np.ndarray:
        """Check for significant deviation from the class proportions with a likelihood-ratio test."""
        expected = counts.sum(axis=0).clip(min=1) * class_proportions
        return (
            2 * (counts * np.log(counts.clip(min=1) / expected)).sum(axis=0)
            >= self.min_z**2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Word odds and the calibration that turns segment scores into a probability."""

    odds: WordOdds
    chance_rate: float
    """The K parameter of the Karlin-Altschul extreme value distribution."""
    max_e_value: float
    intercept: float = 0.0
    slope: float = 0.0

    def e_values(
        self, scores: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of segments reaching each score in clean text of equal length."""
        return np.exp(-self._surprise(scores, offsets, lengths))

    def evidence(
        self, scores: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Sum -log(p) over each text's significant segments, falling back to its best segment."""
        neg_log_e = self._surprise(scores, offsets, lengths)
        # Above 30, the p-value equals the E-value to 13 digits and would soon underflow.
        clipped = neg_log_e.clip(max=30)
        neg_log_p = neg_log_e - clipped - np.log(-np.expm1(-np.exp(-clipped)))
        text_ids = tokens.segment_ids(offsets)
        is_significant = neg_log_e >= -math.log(self.max_e_value)
        evidence = np.bincount(
            text_ids, neg_log_p * is_significant, len(lengths)
        ).astype(float)
        np.maximum.at(evidence, text_ids, neg_log_p)
        return evidence

    def _surprise(
        self, scores: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return scores - np.log(self.chance_rate * lengths[tokens.segment_ids(offsets)])


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as `(start, end, total)`, left to right, in linear time."""
    prefix_sums = np.concatenate([[0.0], scores.cumsum()])
    positive_indices = np.flatnonzero(scores > 0)
    # Entries are (start, end, start sum, end sum, nearest earlier entry with a lower start sum).
    stack: list[tuple[int, int, float, float, int]] = []
    start_sums = prefix_sums[positive_indices].tolist()
    end_sums = prefix_sums[positive_indices + 1].tolist()
    for index, start_sum, end_sum in zip(
        positive_indices.tolist(), start_sums, end_sums
    ):
        start, prev_index = index, len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= start_sum:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= end_sum:
                break
            merge_index = prev_index
            start, _, start_sum, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, index + 1, start_sum, end_sum, prev_index))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 200_000,
    max_words: int = 200_000,
    prior: float = 10.0,
    min_z: float = 3.5,
    max_e_value: float = 0.01,
) -> ToxicityModel:
    """Fit a toxicity model on the texts in `docs` that `labels` marks as toxic (1) or clean (0).

    Training samples the `max_examples` labelled ids with the smallest hashes and keeps the
    `max_words` most informative words and stems. These limits bound all broadcast and collected data.
    `prior` is the weight of the Dirichlet prior in examples per word, and `min_z` is the z-score a
    word or its stem needs to be scored. A passage is significant up to an E-value of `max_e_value`.

    Rows with a null id or label are ignored. An id with conflicting labels is treated as toxic.
    Duplicate rows and exact or near-duplicate texts are deduplicated, keeping the smallest id. If
    either class has no examples, all words score zero and every text gets the smoothed proportion
    of toxic examples, which is below 0.5 for an empty training set.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(column(id_column), sanitize_utf8(column(text_column))).toDF(
        "id", "text"
    )
    label = (column(label_column).cast("int") > 0).cast("int")
    valid_labels = labels.select(
        column(id_column).alias("id"), label.alias("label")
    ).dropna()
    with scratch_scope():
        examples = _sample_deduplicated_examples(texts, valid_labels, max_examples)
        return _calibrate(
            examples, _count_words(examples, max_words, prior, min_z), max_e_value
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add each text's `score` from 0 to 1, its `evidence` and its significant `passages`.

    Each passage has `start` and `end` offsets in code points, `log_odds` and `e_value`. Null and
    empty texts get zero evidence and the lowest score. Rows are scored independently, so ids and
    duplicates do not affect the result.

    Texts are never truncated, and empty input produces an empty DataFrame. Other columns pass
    through unless their names collide with an output column.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model, model.odds.scores())
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return _score_batch(texts, *broadcast_model.value)

    prediction_column = unique_column_name("verdict", docs.columns)
    fields = {
        name: col(prediction_column)[name] for name in ("score", "evidence", "passages")
    }
    scored_docs = docs.withColumn(
        prediction_column, predict(sanitize_utf8(column(text_column)))
    )
    return scored_docs.withColumns(fields).drop(prediction_column)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, with their original columns."""
    wrapped = docs.select(struct("*").alias("row"), column(text_column).alias("text"))
    return (
        score_toxicity(wrapped, model).where(col("score") < threshold).select("row.*")
    )


def _sample_deduplicated_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them so duplicates do not inflate word significance."""

    @arrow_udf("bigint")
    def compute_minhash(batch: pa.Array) -> pa.Array:
        ngrams, offsets = tokens.shingles(_tokenize(batch), _DEDUP_NGRAM_SIZE)
        return pa.array(np.minimum.reduceat(ngrams, offsets[:-1]).view(np.int64))

    matched_labels = (
        labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts, "id", "semi")
    )
    sample = matched_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    hashed = texts.join(broadcast(sample), "id").withColumn(
        "gram", compute_minhash("text")
    )
    deduplicated = hashed.groupBy("gram").agg(
        F.min(struct("id", "label", "text")).alias("first")
    )
    return materialize(
        deduplicated.select("first.text", "first.label"), "toxicity-examples"
    )


def _count_words(
    examples: DataFrame, max_words: int, prior: float, min_z: float
) -> WordOdds:
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    partial_counts = examples.mapInArrow(
        _count_words_in_batches, "word long, stem long, toxic long, clean long"
    )
    counts = materialize(
        partial_counts.groupBy("word", "stem").agg(*sum_exprs), "toxicity-words"
    )
    is_stem = col("word") == col("stem")
    toxic_total, clean_total = (
        total or 0 for total in counts.where(~is_stem).agg(*sum_exprs).first()
    )

    def compute_residual(toxic_column: str, clean_column: str) -> Column:
        total_count = col(toxic_column) + col(clean_column)
        toxic_proportion = toxic_total / max(toxic_total + clean_total, 1)
        return (col(toxic_column) - total_count * toxic_proportion) / sqrt(total_count)

    stems = counts.where(is_stem).drop("word").toDF("stem", "stem_toxic", "stem_clean")
    # Rank each stem after all its words, so it is never the fallback for a known non-toxic word.
    rank_score = greatest(
        compute_residual("toxic", "clean"), compute_residual("stem_toxic", "stem_clean")
    )
    ranked_terms = (
        counts.join(stems, "stem")
        .where(rank_score > 0)
        .orderBy(rank_score.desc(), is_stem, "word")
    )
    word_count_exprs = (
        when(is_stem, 0).otherwise(col(name)) for name in ("toxic", "clean")
    )
    top_terms = (
        ranked_terms.limit(max_words)
        .select("word", *word_count_exprs, "stem_toxic", "stem_clean")
        .toArrow()
    )
    hashes, *count_arrays = (values.to_numpy() for values in top_terms.columns)
    vocabulary, word_counts, stem_counts = pd.Index(hashes.view(np.uint64)), *np.split(
        np.stack(count_arrays), 2
    )
    return WordOdds(
        vocabulary, word_counts, stem_counts, toxic_total, clean_total, prior, min_z
    )


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield toxic and clean document counts per word. Each stem also gets its own `word` row."""
    for batch in batches:
        words = _tokenize(batch["text"])
        stems = _stem_hashes(words).view(np.int64)
        for terms in (words.hashes().view(np.int64), stems):
            term_ids, vocabulary = pd.factorize(terms)
            vocabulary_stems = np.empty_like(vocabulary)
            vocabulary_stems[term_ids] = stems
            distinct_ids, offsets = tokens.distinct_per_segment(term_ids, words.offsets)
            is_toxic = batch["label"].to_numpy()[tokens.segment_ids(offsets)] == 1
            counts = {
                name: np.bincount(distinct_ids[class_mask], minlength=len(vocabulary))
                for name, class_mask in (("toxic", is_toxic), ("clean", ~is_toxic))
            }
            yield pa.record_batch(
                {"word": vocabulary, "stem": vocabulary_stems, **counts}
            )


def _calibrate(
    examples: DataFrame, odds: WordOdds, max_e_value: float
) -> ToxicityModel:
    """Fit K and the logistic regression using leave-one-out scores."""
    scores_by_label = np.stack([odds.scores(less_clean=1), odds.scores(less_toxic=1)])
    broadcast_odds = examples.sparkSession.sparkContext.broadcast(
        (odds, scores_by_label)
    )

    def scan_batches(batches):
        word_odds, score_table = broadcast_odds.value
        for batch in batches:
            words = _tokenize(batch["text"])
            labels = batch["label"]
            word_labels = np.repeat(labels.to_numpy(), words.counts)
            _, totals, offsets = _find_batch_segments(
                score_table[word_labels, word_odds.locate(words)], words
            )
            segments = tokens.list_array(totals, offsets)
            yield pa.record_batch(
                {"label": labels, "length": words.counts, "segments": segments}
            )

    schema = "label int, length bigint, segments array<double>"
    scored_examples = examples.mapInArrow(scan_batches, schema).toArrow()
    labels = scored_examples["label"].to_numpy()
    lengths = scored_examples["length"].to_numpy()
    scores, offsets = tokens.flat_values(scored_examples["segments"])

    clean_tail_count = np.count_nonzero(
        (scores >= _TAIL_START) & (labels[tokens.segment_ids(offsets)] == 0)
    )
    chance_rate = (
        (clean_tail_count + 1)
        * math.exp(_TAIL_START)
        / (lengths[labels == 0].sum() + 1)
    )
    model = ToxicityModel(odds, chance_rate, max_e_value)
    intercept, slope = _fit_logistic(model.evidence(scores, offsets, lengths), labels)
    return replace(model, intercept=intercept, slope=slope)


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit by Newton's method with a weak L2 penalty and one extra zero-evidence clean example."""
    features = np.column_stack([np.ones(len(labels) + 1), np.append(evidence, 0)])
    signed_labels = np.append(2 * labels - 1, -1)
    l2_penalty = 0.1

    def compute_loss(coefficients: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signed_labels * (features @ coefficients)).sum()
            + l2_penalty * (coefficients @ coefficients) / 2
        )

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        error_probs = _logistic(-signed_labels * (features @ weights))
        hessian = (
            features.T * (error_probs * (1 - error_probs))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (signed_labels * error_probs) - l2_penalty * weights
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights = weights + step
    # Round away floating-point differences caused by nondeterministic summation order.
    intercept, slope = weights.round(5).tolist()
    return intercept, max(slope, 0.0)


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _log_ratio(rates: np.ndarray) -> np.ndarray:
    return np.log(rates[0] / rates[1])


def _tokenize(texts: pa.Array) -> tokens.Words:
    return tokens.split_words(texts, tokens.NON_ALPHANUMERIC, lower=True)


def _stem_hashes(words: tokens.Words) -> np.ndarray:
    """Hash each stem, mixing again to avoid colliding with the word of the same spelling."""
    return tokens.mix64(words.truncated(_STEM_CHARACTERS).hashes())


def _find_batch_segments(
    scores: np.ndarray, words: tokens.Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code point bounds, total scores and offsets of a batch's maximal segments."""
    counts = np.zeros(len(words.counts), np.int64)
    bounds, totals = [np.zeros((0, 2), np.int64)], []
    for text_index in np.flatnonzero(tokens.sum_segments(scores > 0, words.offsets)):
        word_slice = slice(words.offsets[text_index], words.offsets[text_index + 1])
        starts, ends, segment_scores = map(
            np.array, zip(*maximal_segments(scores[word_slice]))
        )
        byte_bounds = np.column_stack(
            [words.starts[word_slice][starts], words.ends[word_slice][ends - 1]]
        )
        bounds.append(words.code_points_before(text_index, byte_bounds))
        totals.extend(segment_scores)
        counts[text_index] = len(segment_scores)
    return (
        np.concatenate(bounds),
        np.array(totals, float),
        tokens.counts_to_offsets(counts),
    )


def _score_batch(
    texts: pa.Array, model: ToxicityModel, word_scores: np.ndarray
) -> pa.StructArray:
    words = _tokenize(texts)
    scores = word_scores[model.odds.locate(words)]
    bounds, totals, offsets = _find_batch_segments(scores, words)
    evidence = model.evidence(totals, offsets, words.counts)
    e_values = model.e_values(totals, offsets, words.counts)
    is_significant = e_values <= model.max_e_value
    starts, ends = bounds[is_significant].T.astype(np.int32)
    passages = tokens.struct_array(
        start=starts,
        end=ends,
        log_odds=totals[is_significant],
        e_value=e_values[is_significant],
    )
    return tokens.struct_array(
        score=_logistic(model.intercept + model.slope * evidence),
        evidence=evidence,
        passages=tokens.list_array(
            passages, tokens.filter_offsets(is_significant, offsets)
        ),
    )
