"""Predefined reports over a corpus directory, each applying one operator to all documents.

Reports that can be expressed in SQL are followed by a constant with the equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallyframe.llm.decontamination import build_benchmark_ngrams, find_contamination
from tallyframe.llm.jaccard.join import cluster_near_duplicates
from tallyframe.llm.licenses.scan import scan_licenses
from tallyframe.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from tallyframe.llm.pii import find_pii
from tallyframe.llm.substring_dedup import remove_repeated_passages
from tallyframe.llm.support.arrays import to_sorted_csv
from tallyframe.llm.support.text import text_or_empty
from tallyframe.llm.tables import read_corpus_table
from tallyframe.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

BASE_PII_KINDS = ("email", "ip", "card", "phone")
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
TRAINING_RECIPE = MixConfig(budget=1.5, max_epochs=2)


def is_held_out(doc_id: Column) -> Column:
    """Flag documents in the deterministic 20% holdout set used to evaluate the toxicity model."""
    return crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on `docs` and the corpus `labels` table, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~is_held_out(col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and the passages that contribute to it."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
        _format_structs(col("passages"), "start", "end").alias("passages"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the most common kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    base_spans = _format_structs(
        filter_by_kind(*BASE_PII_KINDS), "kind", "start", "end"
    )
    return find_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(base_spans, 256).alias("base_sha256"),
        _format_structs(col("pii"), "kind", "start", "end").alias("spans"),
        _format_structs(col("pii"), "score").alias("scores"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    ngrams = build_benchmark_ngrams(read_corpus_table(spark, data_dir, "benchmark"))
    return find_contamination(_read_texts(spark, data_dir), ngrams).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(to_sorted_csv(col("items")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_PLAIN_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id, {_PLAIN_WORDS_SQL} AS words FROM benchmark),
docs AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
sized AS (SELECT *, least(len(words), 10) AS width FROM items WHERE len(words) > 0),
known AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ')
                            FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM sized),
windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM sized)) AS width FROM docs)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM windows JOIN known USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of direct matches."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with match positions for the most common families."""
    base_matches = col("base_matches")
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches.start).cast("bigint").alias("first_word"),
        array_max(base_matches.start).cast("bigint").alias("last_word"),
        to_sorted_csv(base_matches.label).alias("base_labels"),
        to_sorted_csv(concat(base_matches.label, "licenses.label")).alias("labels"),
        "score",
        _format_structs(col("licenses"), "label", "start", "end").alias("detections"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words deduplication removes per document, with a digest of those left."""
    remaining_words = trim(
        regexp_replace(text_or_empty("text"), r"[\x20\x09-\x0D]+", " ")
    )
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT *, count(*) OVER ahead = 13 AS is_whole, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS is_repeat
    FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and shard assignments in the training mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), TRAINING_RECIPE
    )
    return plan.usage().select(
        col("id").alias("doc_id"),
        *("size", "source_size", "target", "taken", "source"),
        array_join("shards", ",").alias("shards"),
    )


REPORTS = (
    toxicity_scores,
    personal_data_spans,
    benchmark_contamination,
    near_duplicate_classes,
    license_findings,
    repeated_passage_removal,
    source_mix,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string of colon-separated `fields`."""

    def format_struct(struct: Column) -> Column:
        return concat_ws(":", *(struct[name].cast("string") for name in fields))

    return array_join(transform(structs, format_struct), ",")
