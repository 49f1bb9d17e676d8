"""Self-join a corpus on the Jaccard similarity of word n-grams.

1. Deduplicate texts with identical n-gram sets, so exact duplicates add no further work.
2. Split MinHash signatures into LSH bands, and shuffle on the band hashes to form buckets.
3. Group buckets with the same most central member (the `leader`) into a neighbourhood, so a text is
   shuffled once per neighbourhood rather than once per band.
4. In an oversized neighbourhood, first compare each text with the leader, which acts as a pivot.
   Jaccard distance is a metric, so texts within half the maximum distance of the pivot all match
   each other. Such a clique needs no pairwise comparisons, regardless of size. Texts with too many
   unique n-grams are pruned, for example when a neighbourhood only shares boilerplate.
5. Split the rest of each neighbourhood into tiles, and verify each tile's candidate pairs on their
   full n-gram sets in one task. A pair is assigned to the first band in which it collides, so it is
   verified once. For clustering, a tile emits link counts and a spanning forest instead of pairs.

Bucket sizes are not capped: every neighbourhood is fully verified, using as many tasks as needed.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyframe.functions.columns import column, unique_column_name
from tallyframe.llm.jaccard import tiles
from tallyframe.llm.jaccard.sketches import SimilarityConfig, sketch_texts
from tallyframe.llm.support.arrays import index_range
from tallyframe.llm.support.groups import (
    connected_components,
    get_shuffle_partitions,
    with_group_totals,
)
from tallyframe.llm.support.text import sanitize_utf8, row_key
from tallyframe.llm.support.workers import prepare_workers
from tallyframe.storage.scratch import materialize_with_cleanup, materialize

# Per-text overhead added to the n-gram count, to limit the pairs in a block of short texts.
_GRAMS_PER_TEXT = 250
_COMPARISONS = (
    "node bigint, clique bigint, copies bigint, is_lent boolean, size bigint, jaccard double, "
    "extra array<bigint>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, `class_id`, `class_size` and `n_links`.

    A cluster is a connected component of the similarity graph, identified by its smallest id.
    `n_links` counts the other rows at or above the threshold, including exact duplicates. Each row
    is a separate document, even with a null or duplicate id. Null and blank texts form one cluster.

    Text is never truncated, other columns are ignored, and empty input produces an empty result.
    """
    closeness = (1 + similarity.threshold) / 2
    return _compute_clusters(
        docs, similarity, id_column, text_column, closeness
    ).select(
        col("key.id").alias(id_column),
        col("first.key.id").alias("class_id"),
        "class_size",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each near-duplicate cluster.

    Ties between rows with the same id and text are broken arbitrarily. All columns pass through
    unchanged, regardless of name, and empty input produces an empty result.
    """
    join_key = unique_column_name("key", docs.columns)
    # Link counts are not needed here, so matching the pivot is enough to assign a text's cluster.
    clusters = _compute_clusters(
        docs, similarity, id_column, text_column, similarity.threshold
    )
    canonical_keys = clusters.filter("node = first.node").select(
        col("key").alias(join_key)
    )
    keyed_docs = docs.withColumn(join_key, row_key(id_column, text_column))
    return (
        keyed_docs.join(canonical_keys, join_key, "semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct texts and a mapping from rows to texts.

    The first DataFrame has one row per pair, with `left_id`, `right_id` and `jaccard`. A text is
    identified by the smallest id among its exact duplicates. The second DataFrame maps each row's
    id to that `text_id`.
    """
    search = _CandidateSearch(docs, similarity, id_column, text_column)
    return search.pairs(), search.rows.select(col("key.id").alias(id_column), "text_id")


def _compute_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    closeness: float,
) -> DataFrame:
    def build_clusters() -> DataFrame:
        return _CandidateSearch(docs, similarity, id_column, text_column).classes(
            closeness
        )

    return materialize_with_cleanup(docs.sparkSession, build_clusters, "classes")


class _CandidateSearch:
    """Materialize and verify the LSH candidates for one similarity join."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        id_column: str,
        text_column: str,
    ):
        prepare_workers(docs.sparkSession)
        key = row_key(id_column, text_column)
        keyed_docs = docs.select(
            key.alias("key"), sanitize_utf8(column(text_column)).alias("text")
        )
        self.similarity = similarity
        self.rows = _sketch_rows(keyed_docs, similarity)
        canonical_rows = self.rows.filter("node = original")
        self.neighbours = _find_shared_buckets(canonical_rows)
        candidate_rows = canonical_rows.join(self.neighbours, "node", "semi")
        self.candidates = materialize(
            keyed_docs.join(candidate_rows, "key").dropDuplicates(["key"]), "texts"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct texts."""
        similarity = self.similarity
        id_type = dict(self.rows.dtypes)["text_id"]

        def verify_tile(tile: pa.Table) -> pa.Table:
            return tiles.find_tile_pairs(tile, similarity)

        schema = f"left_id {id_type}, right_id {id_type}, jaccard double"
        neighbours, _ = self._thin_crowds(closeness=1)
        pairs = self._tiles(neighbours, None).applyInArrow(verify_tile, schema)
        ids = sort_array(array("left_id", "right_id"))
        return pairs.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"
        )

    def classes(self, closeness: float) -> DataFrame:
        """Return each row's `key`, `node` and `n_links`, with its cluster's `first` row and size.

        Texts with a similarity of at least `closeness` to the same pivot are treated as a clique.
        """
        forest = self._forest(*self._thin_crowds(closeness))
        roots = connected_components(forest.select("node", "root"))
        node_results = forest.drop("root").unionByName(roots, allowMissingColumns=True)
        # Union the results with the rows, then aggregate by text to propagate them to duplicates.
        combined = self.rows.select("key", "node", "original").unionByName(
            node_results.withColumnRenamed("node", "original"), allowMissingColumns=True
        )
        is_duplicate = col("node").isNotNull() & (col("node") != col("original"))
        text_aggs = {
            "class": (F.min, coalesce("root", "original")),
            "n_links": (F.sum, coalesce("links", is_duplicate.cast("bigint"))),
        }
        rows = with_group_totals(combined, "original", text_aggs, "node").dropna(
            subset="node"
        )
        rows = materialize(rows.select("key", "node", *text_aggs), "classes")
        sort_key = struct(col("key.id").isNull().alias("nameless"), "key", "node")
        cluster_aggs = {"first": (F.min, sort_key), "class_size": (F.sum, lit(1))}
        return with_group_totals(rows, "class", cluster_aggs, "node")

    def _forest(self, neighbours: DataFrame, cliques: DataFrame | None) -> DataFrame:
        """Return spanning forest edges from `node` to `root`, with partial counts in `links`."""
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            return tiles.spanning_forest(tile, similarity)

        schema = "node bigint, root bigint, links bigint"
        forest = self._tiles(neighbours, cliques).applyInArrow(verify_tile, schema)
        if cliques is not None:
            with_sizes = with_group_totals(
                cliques, "clique", {"rows": (F.sum, col("copies"))}, "node"
            )
            forest = forest.union(
                with_sizes.selectExpr("node", "clique", "rows - copies")
            )
        return materialize(forest, "links")

    def _thin_crowds(self, closeness: float) -> tuple[DataFrame, DataFrame | None]:
        """Prune nodes that cannot match from oversized neighbourhoods, and find cliques.

        Return the remaining neighbours and the `clique` of each `node` close to its pivot. The
        second result is None if no neighbourhood is oversized.
        """
        is_oversized = col("load") > self.similarity.block_grams
        loads = self.neighbours.groupBy("leader").agg(F.sum("bulk").alias("load"))
        if loads.filter(is_oversized).count() == 0:
            return self.neighbours, None

        load_agg = {"load": (F.sum, col("bulk"))}
        with_load = materialize(
            with_group_totals(self.neighbours, "leader", load_agg, "node"), "loads"
        )
        comparisons = self._compare_with_pivots(with_load.filter(is_oversized))
        is_near_pivot = ~col("is_lent") & (col("jaccard") >= closeness)
        is_prunable = is_oversized & (col("node") == col("loner"))
        prunable_nodes = _find_prunable_nodes(
            comparisons, self.similarity.threshold
        ).toDF("loner")
        return (
            with_load.join(prunable_nodes, is_prunable, "anti").drop("load"),
            comparisons.filter(is_near_pivot).select("node", "clique", "copies"),
        )

    def _compare_with_pivots(self, oversized: DataFrame) -> DataFrame:
        """Compare each text in `oversized` once, with the leader of its largest neighbourhood."""
        gram_words = self.similarity.gram_words
        block_grams = self.similarity.block_grams

        def compare_block(block: pa.Table) -> pa.Table:
            return tiles.compare_with_pivot(block, gram_words)

        largest = oversized.groupBy("node").agg(
            F.max(struct("load", "leader")).alias("crowd")
        )
        block = pmod(xxhash64("node"), ceil(col("crowd.load") / block_grams))
        assigned = largest.select(
            "node", col("crowd.leader").alias("clique"), block.alias("block")
        )
        pivots = assigned.selectExpr(
            "clique AS node", "clique", "block", "true AS is_lent"
        ).distinct()
        blocks = pivots.union(assigned.withColumn("is_lent", lit(False)))
        texts = blocks.join(self.candidates.select("node", "copies", "text"), "node")
        comparisons = texts.groupBy("clique", "block").applyInArrow(
            compare_block, _COMPARISONS
        )
        return materialize(comparisons, "comparisons")

    def _tiles(self, neighbours: DataFrame, cliques: DataFrame | None) -> GroupedData:
        """Group candidate texts so that each unverified pair is assigned to exactly one tile.

        Within a neighbourhood, texts in the leader's clique go to inner blocks and all others go to
        outer blocks. Inner blocks do not need to be compared with each other.
        """
        if cliques is None:
            null_id = lit(None).cast("bigint")
            annotated = neighbours.withColumns({"clique": null_id, "centre": null_id})
        else:
            leader_clique = (F.max, when(col("node") == col("leader"), col("clique")))
            joined = materialize(
                neighbours.join(cliques.drop("copies"), "node", "left"), "thinned"
            )
            annotated = with_group_totals(
                joined, "leader", {"centre": leader_clique}, "node"
            )
            annotated = materialize(annotated, "neighbours")
        is_inner = (col("clique") == col("centre")).eqNullSafe(True)
        capped_weight = least(col("bulk"), lit(self.similarity.block_grams))
        load_aggs = {
            "inner": (F.sum, when(is_inner, capped_weight).otherwise(0)),
            "outer": (F.sum, when(~is_inner, capped_weight).otherwise(0)),
        }
        num_inner, num_outer = (
            ceil(col(name) / self.similarity.block_grams) for name in load_aggs
        )
        node_hash = xxhash64("node")
        block = when(is_inner, num_outer + pmod(node_hash, num_inner)).otherwise(
            pmod(node_hash, num_outer)
        )
        num_paired_blocks = when(is_inner, num_outer).otherwise(num_outer + num_inner)
        return (
            with_group_totals(annotated, "leader", load_aggs, "node", col("outer") > 0)
            .join(
                self.candidates.select("node", "text_id", "text", "copies", "bands"),
                "node",
            )
            .withColumns({"block": block, "faced": num_paired_blocks})
            .withColumn("facing", explode(index_range(col("faced"))))
            .withColumns(
                {"low": least("block", "facing"), "high": greatest("block", "facing")}
            )
            # Pin the partition count: near-duplicates compress so well that Spark would coalesce.
            .repartition(get_shuffle_partitions(annotated), "leader", "low", "high")
            .groupBy("leader", "low", "high")
        )


def _sketch_rows(keyed_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute MinHash sketches and return each row's `key` with a unique `node` id.

    Rows with identical n-gram sets share a canonical node, `original`, and are counted in `copies`.
    """
    num_bands, rows_per_band = similarity.banding()

    @arrow_udf(
        "digest struct<high bigint, low bigint>, size bigint, bands array<bigint>"
    )
    def sketch(texts: pa.Array) -> pa.Array:
        return sketch_texts(texts, similarity, num_bands, rows_per_band)

    sketches = keyed_docs.select("key", sketch("text").alias("sketch"))
    # The ids are nondeterministic, so materialize them at once to keep them stable downstream.
    with_ids = sketches.select(
        "key", "sketch.*", monotonically_increasing_id().alias("node")
    )
    digest_aggs = {
        "original": (F.min, col("node")),
        "text_id": (F.min, col("key.id")),
        "copies": (F.sum, lit(1)),
    }
    grouped = with_group_totals(
        materialize(with_ids, "sketches"), "digest", digest_aggs, "node"
    )
    canonical_bands = when(col("node") == col("original"), col("bands"))
    return materialize(
        grouped.withColumn("bands", canonical_bands).drop("digest"), "rows"
    )


def _find_shared_buckets(canonical_rows: DataFrame) -> DataFrame:
    """Find LSH buckets with multiple members and group them by their most central member.

    Return one row per `leader` and `node`, with the node's weight (`bulk`) and the band indices of
    its buckets under that leader (`own_bands`).
    """
    weight = (col("size") + _GRAMS_PER_TEXT).alias("bulk")
    buckets = canonical_rows.select(
        "node", weight, posexplode("bands").alias("band", "bucket")
    )
    size_agg = {"members": (F.sum, lit(1))}
    is_shared = col("members") > 1
    shared_buckets = with_group_totals(buckets, "bucket", size_agg, "node", is_shared)
    centrality = F.sum("members").over(Window.partitionBy("node"))
    shared_buckets = materialize(
        shared_buckets.withColumn("company", centrality), "buckets"
    )
    leader_agg = {"best": (F.max, struct("company", "node"))}
    with_leader = with_group_totals(shared_buckets, "bucket", leader_agg, "node")
    neighbours = with_leader.groupBy(col("best.node").alias("leader"), "node", "bulk")
    return materialize(
        neighbours.agg(collect_list("band").alias("own_bands")), "neighbours"
    )


def _find_prunable_nodes(comparisons: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes that share too few n-grams with other compared texts to meet `threshold`."""
    # Count pivot n-grams twice so they are never unique: other texts omit them from `extra`.
    doc_count = when(col("is_lent"), 2).otherwise(1).alias("holders")
    return (
        comparisons.select("node", "size", doc_count, explode("extra").alias("gram"))
        .groupBy("gram")
        .agg(
            F.sum("holders").alias("holders"),
            *(F.max(n).alias(n) for n in ("node", "size")),
        )
        .filter("holders = 1")
        .groupBy("node", "size")
        .count()
        .filter((col("size") - col("count")) / col("size") < threshold)
        .select("node")
    )
