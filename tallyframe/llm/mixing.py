"""Mixing sources to target weights into shuffled shards, with SQL functions only.

1. A budget of words is shared among the sources by weight, up to a number of epochs each.
2. A source's documents, in random order and epoch after epoch, form a stream that ends at its
   target. The stream is cut into blocks, and a document belongs to the block in which it starts.
3. A binary tree splits the sources' exact numbers of blocks among the shards. Each split is a
   multivariate hypergeometric draw, so shards are made up as after a shuffle of all blocks.
4. Shards draw disjoint blocks from a random permutation of each source, and shuffle their own rows.

All chance comes from hashes of the seed. A rerun, a retried task or another partitioning gives the
same mix. Only the table of sources, one row each, is ever handled by a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    regexp_substr,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyframe.functions.columns import column, alias_columns, unique_column_name
from tallyframe.llm.support.arrays import let, index_range, prefix_scan
from tallyframe.llm.support.groups import get_shuffle_partitions, with_shuffled_offsets
from tallyframe.llm.support.text import count_whitespace_tokens, row_key, text_or_empty
from tallyframe.operators.joins import lookup_join
from tallyframe.operators.literals import inline_table
from tallyframe.storage.scratch import materialize

Weights = DataFrame | Mapping[str | None, float]

# After so many levels the nodes of the tree are spread over the cluster again.
_LEVELS_PER_STAGE = 8


@dataclass(frozen=True)
class MixConfig:
    """How much to mix, and into what."""

    budget: float = 1.0
    """The words of the mix, as a multiple of the words of the input."""
    max_epochs: int = 1
    """How often a document may be taken."""
    block_words: int = 4096
    blocks_per_shard: int = 256
    seed: int = 1

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(f"a size of the recipe is out of range: {self}")


@dataclass(frozen=True)
class MixPlan:
    """A mix without its texts. A document's `key` has its `id`, `source` and a text `digest`."""

    sources: DataFrame
    """`source`, `source_no`, `weight`, `source_size`, `target`, and its `quota` and `blocks`."""
    documents: DataFrame
    """`key`, `source` and `size`."""
    placements: DataFrame
    """`key`, `epoch`, `size`, the words `taken`, `shard` and `position`."""

    def usage(self) -> DataFrame:
        """Per document, its `id`, `source`, `size`, `source_size`, `target` and words `taken`."""
        taken = self.placements.groupBy("key").agg(
            F.sum("taken").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        used = self.documents.join(taken, "key", "left")
        return lookup_join(used, self.sources, ["source"], match_nulls=True).select(
            "key.id",
            "source",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            coalesce("shards", array()).alias("shards"),
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Each `source` with a `weight` dealt from `cycle` in code point order, null last."""
    turn = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in cycle])[turn % len(cycle)]
    sources = docs.select(column(source_column).alias("source")).distinct()
    return sources.withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    recipe: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Decide which documents go where. `weights` maps each `source` to a `weight`.

    A document's size is its number of words between white space. Each source gives exactly its
    target, rounded to a word; for that, the last document of its stream may be cut short.

    Null is a source like any other, and one without a positive weight gives nothing. Null and
    blank texts have size 0 and are not placed. Rows that are equal in id, source and text are one
    document; otherwise ids may be null or repeated.
    """
    if isinstance(weights, Mapping):
        weights = inline_table(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    sized = docs.select(
        _document_key(id_column, text_column, source_column).alias("key"),
        column(source_column).alias("source"),
        count_whitespace_tokens(text_or_empty(text_column)).alias("size"),
    )
    documents = materialize(sized.distinct(), "sizes")
    sources = materialize(
        _allocate_source_quotas(documents, weights, recipe), "sources"
    )
    placed = _sample_documents(documents, sources, recipe).join(
        _assign_blocks_to_shards(split_quotas(sources, recipe), recipe),
        ["source_no", "block"],
    )
    lot = xxhash64(lit(recipe.seed), "epoch", "key")
    position = (
        row_number().over(Window.partitionBy("shard").orderBy(lot, "epoch", "key")) - 1
    )
    placements = placed.select(
        "key", "epoch", "size", "taken", "shard", position.alias("position")
    )
    return MixPlan(sources, documents, placements)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    recipe: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix of `plan_mix`: a row for each use of a document, each shard whole and in order.

    Adds `shard`, `position`, `epoch` and the words `taken`. Texts are shuffled once to meet the
    plan and once into their shards.

    Texts of any length are counted whole, and an empty table gives an empty one. Other columns pass
    through, except those named like a result.
    """
    plan = plan_mix(docs, weights, recipe, id_column, text_column, source_column)
    key = unique_column_name("key", docs.columns)
    place = unique_column_name("place", docs.columns)
    keyed = docs.withColumn(key, _document_key(id_column, text_column, source_column))
    places = plan.placements.groupBy(col("key").alias(key)).agg(
        collect_list(struct("shard", "position", "epoch", "taken", "size")).alias(place)
    )
    taken = (
        keyed.join(places, key).dropDuplicates([key]).withColumn(place, explode(place))
    )

    text, at = column(text_column), col(place)
    first_words = format_string(r"(?:\s*+\S++){%d}+", at.taken)
    kept = when(at.taken < at["size"], regexp_substr(text, first_words)).otherwise(text)
    fields = {name: at[name] for name in ("shard", "position", "epoch", "taken")}
    mixed = taken.withColumns({text_column: kept, **fields}).drop(key, place)
    return mixed.repartition("shard").sortWithinPartitions("shard", "position")


def split_quotas(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Split the `blocks` of each `source_no` among the shards: `shard`, `source_no`, `blocks`.

    All shards but the last get `blocks_per_shard` blocks. A node of the tree is a range of shards
    with the quotas of the sources in it; its left half draws from these and the right has the rest.
    """
    total = sources.agg(F.sum("blocks")).first()[0] or 0
    shards = max(-(-total // recipe.blocks_per_shard), 1)
    all_quotas = sort_array(collect_list(struct("source_no", "blocks")))
    root = sources.filter("blocks > 0").agg(lit(0), lit(shards), all_quotas)
    nodes = root.toDF("first", "end", "quotas")

    first = col("first")
    end = col("end")
    quotas = col("quotas")
    middle = first + shiftright(end - first, 1)
    draws = (middle - first).cast("bigint") * recipe.blocks_per_shard

    def node(start: Column, stop: Column, counts: Column) -> Column:
        shares = zip_with(
            quotas, counts, lambda quota, count: quota.withField("blocks", count)
        )
        present = F.filter(shares, lambda share: share.blocks > 0)
        return struct(*alias_columns({"first": start, "end": stop, "quotas": present}))

    def halves(left: Column) -> Column:
        right = zip_with(quotas.blocks, left, lambda whole, drawn: whole - drawn)
        return array(node(first, middle, left), node(middle, end, right))

    seed = xxhash64(lit(recipe.seed), first, end)
    children = inline(
        let(multivariate_hypergeometric(quotas.blocks, draws, seed), halves)
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(children).filter(first < end)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(get_shuffle_partitions(nodes), "first")
    return materialize(nodes, "shards").select(first.alias("shard"), inline(quotas))


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """How many of each kind are among `draws` items taken without replacement from `counts`.

    The draws are split between two halves of the kinds, then between their halves, and so on.
    """

    def by_halving(sums: Column) -> Column:
        def items_before(kind: Column) -> Column:
            return coalesce(get(sums, least(kind, F.size(sums)) - 1), lit(0))

        def halve(shares: Column, step: Column) -> Column:
            half = call_function("shiftleft", lit(1), step)

            def split(share: Column, i: Column) -> Column:
                low, middle, high = (
                    items_before((2 * i + part) * half) for part in range(3)
                )
                left = hypergeometric(
                    high - low, middle - low, share, xxhash64(seed, step, i)
                )
                return let(left, lambda drawn: array(drawn, share - drawn))

            return flatten(transform(shares, split))

        steps = sequence(length(F.bin(F.size(sums))) - 1, lit(0))
        return F.slice(aggregate(steps, array(draws), halve), 1, F.size(sums))

    return let(prefix_scan(counts), by_halving)


def hypergeometric(
    population: Column, marked: Column, draws: Column, seed: Column
) -> Column:
    """How many of `draws` items, taken without replacement, are among the `marked` ones.

    The outcome with the largest log-probability plus Gumbel noise has just that distribution.
    Outcomes further from the mean than are tried have together a chance below 1e-21 (Hoeffding).
    """

    def state(log_weight: Column, best: Column, outcome: Column) -> Column:
        return struct(
            *alias_columns({"log_weight": log_weight, "best": best, "outcome": outcome})
        )

    def draw(urn: Column) -> Column:
        good, bad, taken, lot = (urn[i] for i in range(4))
        most = least(good, taken)
        mean = taken * (good / greatest(good + bad, lit(1)))
        reach = 5 * sqrt(most)
        low = greatest(lit(0), taken - bad, floor(mean - reach))
        high = least(most, ceil(mean + reach))

        def try_outcome(now: Column, k: Column) -> Column:
            uniform = (shiftrightunsigned(xxhash64(lot, k), 12) + 0.5) / 2.0**52
            bid = now.log_weight - log(-log(uniform))
            ratio = (good - k) / (k + 1) * (taken - k) / (bad - taken + k + 1)
            leader = when(bid > now.best, k).otherwise(now.outcome)
            return state(now.log_weight + log(ratio), greatest(bid, now.best), leader)

        start = state(lit(0.0), lit(float("-inf")), low)
        return aggregate(
            sequence(low, high), start, try_outcome, lambda last: last.outcome
        )

    return let(array(marked, population - marked, draws, seed), draw)


def _document_key(id_column: str, text_column: str, source_column: str) -> Column:
    return row_key(id_column, text_column).withField("source", column(source_column))


def _allocate_source_quotas(
    documents: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Share the budget by weight, passing on what a source cannot give until none is over."""
    stated = weights.groupBy("source").agg(F.max("weight")).toDF("weighted", "weight")
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sizes.join(
        stated, col("source").eqNullSafe(col("weighted")), "left"
    ).select("source", "source_size", greatest("weight", lit(0.0)).alias("weight"))
    weight = col("weight")
    limit = col("source_size") * recipe.max_epochs

    # Sources run dry in this order. If those before one are dry, the others share what is left at
    # some number of words per weight; the true number is the largest of these.
    by_drought = Window.orderBy(try_divide(limit, weight).asc_nulls_last(), "source")
    whole = by_drought.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = by_drought.rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.orderBy(
        try_divide(limit, weight).desc_nulls_first(), desc("source")
    )
    left = recipe.budget * F.sum("source_size").over(whole) - (
        F.sum(limit).over(so_far) - limit
    )
    levelled = sources.withColumn(
        "level", try_divide(left, F.sum(weight).over(from_here))
    )
    share = coalesce(F.max("level").over(whole), lit(0.0)) * weight
    number = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        levelled.withColumns(
            {"source_no": number, "target": least(share, limit.cast("double"))}
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("blocks", ceil(col("quota") / recipe.block_words))
        .drop("level")
    )


def _sample_documents(
    documents: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Each time a document is taken: its `epoch`, its `block` and the words `taken`."""
    giving = sources.filter("quota > 0").select(
        "source", "source_no", "source_size", "quota"
    )
    key, size = col("key"), col("size")
    offered = lookup_join(
        documents.filter(size > 0), giving, ["source"], "inner", match_nulls=True
    )
    lined_up = with_shuffled_offsets(
        offered, "source_no", key, size, "offset", recipe.seed
    )
    epochs = expr("int((quota - offset + source_size - 1) div source_size)")
    return (
        lined_up.withColumn("epoch", explode(index_range(epochs)))
        .withColumn("start", expr("epoch * source_size + offset"))
        .withColumn("block", expr(f"start div {recipe.block_words:d}"))
        .withColumn("taken", least(size, col("quota") - col("start")))
    )


def _assign_blocks_to_shards(quotas: DataFrame, recipe: MixConfig) -> DataFrame:
    """Give the shards' slots the blocks of their source in random order, each block to one slot."""
    slots = quotas.withColumn("slot", explode(index_range(col("blocks"))))
    identity = struct("source_no", "shard", "slot")
    drawn = with_shuffled_offsets(
        slots, "source_no", identity, lit(1), "block", recipe.seed
    )
    return drawn.select("source_no", "block", "shard")
