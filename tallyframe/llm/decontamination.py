"""Finding and removing benchmark text in training documents, with SQL functions only.

The benchmark's normalised word windows form a hash table. Every window of every document is looked
up in it by hash, and a hit counts once its words are found to be the same.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyframe.functions.columns import column, unique_column_name
from tallyframe.llm.support.arrays import let, merge_intervals, index_range
from tallyframe.llm.support.text import (
    WORD_PATTERN,
    count_normalized_words,
    find_matches,
    normalized_words,
    replace_spans,
    row_key,
    text_or_empty,
)
from tallyframe.operators.joins import lookup_join, estimate_size_bytes
from tallyframe.storage.scratch import materialize

WINDOW_WORDS = 10
BROADCAST_LIMIT_BYTES = 128 * 2**20


def build_benchmark_ngrams(
    benchmark: DataFrame,
    id_column: str = "item_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Each distinct window of the benchmark: its `hash`, `width`, `phrase` and the `items` with it.

    Texts are compared without ASCII punctuation and capitals. An item with fewer words than a
    window is one window, and one without words has none. Items without an id still have windows.
    """
    items = benchmark.select(
        column(id_column).alias("item"),
        normalized_words(text_or_empty(text_column)).alias("words"),
    )
    sized = items.withColumn("width", least(size("words"), lit(window_words)))
    windows = _windows(sized.filter("width > 0")).groupBy("hash", "width", "phrase")
    return materialize(windows.agg(collect_set("item").alias("items")), "benchmark")


def find_contamination(
    docs: DataFrame,
    windows: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add to each row what it shares with the `benchmark_windows`.

    `n_words` counts its words and `n_hit` those inside any hit. `hit_spans` are the maximal runs of
    overlapping hits, in words, and `items` the sorted ids of the items hit. A null or empty text
    has no words. Rows with a null or repeated id each get the result of their own text.

    The windows, and then the hits, are broadcast if they measure at most `broadcast_limit` bytes.
    Only otherwise is any text shuffled.

    Texts of any length are scanned whole, and an empty table gives an empty one. Other columns pass
    through, except those named like a result.
    """
    found = unique_column_name("found", docs.columns)
    joined = _with_benchmark_matches(
        docs, windows, id_column, text_column, found, broadcast_limit
    )
    spans = coalesce(col(found).spans, array())
    covered = aggregate(
        spans, lit(0), lambda total, span: total + span.end - span.start
    )
    return joined.withColumns(
        {
            "n_words": count_normalized_words(text_or_empty(text_column)),
            "n_hit": covered.cast("bigint"),
            "hit_spans": spans,
            "items": coalesce(col(found)["items"], array()),
        }
    ).drop(found)


def decontaminate(
    docs: DataFrame,
    windows: DataFrame,
    remove: str = "documents",
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Remove the `documents` that have a hit, or only the `spans` hit. Other rows stay unchanged.

    A span is cut from the start of its first word to the end of its last. Hits are judged on the
    input, so words that meet across a cut are not looked up again.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', got {remove!r}")
    found = unique_column_name("found", docs.columns)
    joined = _with_benchmark_matches(
        docs, windows, id_column, text_column, found, broadcast_limit
    )
    if remove == "documents":
        return joined.filter(col(found).isNull()).drop(found)

    def in_code_points(words: Column) -> Column:
        return transform(
            col(found).spans,
            lambda span: struct(
                words[span.start].start.alias("start"),
                words[span.end - 1].end.alias("end"),
            ),
        )

    text = column(text_column)
    cuts = let(find_matches(text, lit(WORD_PATTERN)), in_code_points)
    cut = let(cuts, lambda spans: replace_spans(text, spans, lambda _: lit("")))
    kept = when(col(found).isNull(), text).otherwise(cut)
    return joined.withColumn(text_column, kept).drop(found)


def _windows(texts: DataFrame) -> DataFrame:
    """One row for each run of `width` of the `words`, with its `start`, `hash` and `phrase`."""
    starts = index_range(size("words") - col("width") + 1)
    window = F.slice("words", col("start") + 1, col("width"))
    described = {"hash": xxhash64(window), "phrase": array_join(window, " ")}
    return (
        texts.withColumn("start", explode(starts)).withColumns(described).drop("words")
    )


def _with_benchmark_matches(
    docs: DataFrame,
    windows: DataFrame,
    id_column: str,
    text_column: str,
    out: str,
    broadcast_limit: int,
) -> DataFrame:
    """Add `out`: the `spans` and `items` hit in the row, or null."""
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    key = row_key(id_column, text_column)
    texts = docs.select(
        key.alias("key"), normalized_words(text_or_empty(text_column)).alias("words")
    )
    scanned = _windows(
        texts.withColumn("width", explode(lit(widths).cast("array<int>")))
    )
    hits = lookup_join(
        scanned,
        windows.select("hash", col("phrase").alias("known_phrase"), "items"),
        ["hash"],
        "inner",
        # An equality would become part of the join key, and build the phrase of every window.
        condition=array_contains(array("known_phrase"), col("phrase")),
        broadcast_limit=broadcast_limit,
    )
    span = struct("start", (col("start") + col("width")).alias("end"))
    summary = struct(
        merge_intervals(sort_array(collect_set(span))).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
    )
    twin = unique_column_name("key", [*docs.columns, out])
    per_text = materialize(
        hits.groupBy(col("key").alias(twin)).agg(summary.alias(out)), "hits"
    )
    if estimate_size_bytes(per_text) <= broadcast_limit:
        per_text = broadcast(per_text)
    return docs.join(per_text, key == col(twin), "left").drop(twin)
