import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit

from tallyframe.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    hypergeometric,
    mix_sources,
    multivariate_hypergeometric,
    plan_mix,
    split_quotas,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm import plain
from tests.llm.samples import random_words, text

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"hot": 1, "rare": 5, "usual": 2, None: 1, "blank": 3, "absent": 9}
RECIPE = MixConfig(budget=1.2, max_epochs=2, block_words=50, blocks_per_shard=8)


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["hot"] * 200 + ["usual"] * 90 + ["rare"] * 6 + [None] * 30 + ["unweighted"] * 5
    )
    rows = [
        (i, text(random_words(i, rng.randrange(40))), s) for i, s in enumerate(sources)
    ]
    return rows + [
        (900, None, "hot"),
        (901, " ", "blank"),
        (902, text(random_words(1, 900)), "hot"),
    ]


def long(value: int):
    return lit(value).cast("bigint")


def test_draws_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [5, 0, 3, 4], 20_000
    draw = multivariate_hypergeometric(array(*map(long, counts)), long(6), col("id"))
    observed = spark.range(trials).groupBy(draw).count().collect()
    probabilities = [
        math.prod(map(math.comb, counts, outcome)) / math.comb(12, 6)
        for outcome, _ in observed
    ]
    assert all(sum(outcome) == 6 for outcome, _ in observed) and sum(
        probabilities
    ) == pytest.approx(1)
    for (_, count), probability in zip(observed, probabilities):
        assert abs(count - trials * probability) < 4.5 * math.sqrt(trials * probability)


def test_large_draws_have_expected_mean_and_stddev(spark):
    draw = hypergeometric(
        long(4 * 10**9), long(10**9), long(10**6), col("id")
    ).alias("k")
    mean, stddev = spark.range(200).select(draw).agg(avg("k"), F.stddev("k")).first()
    assert mean == pytest.approx(250_000, abs=130) and stddev == pytest.approx(
        433, rel=0.2
    )


def test_split_quotas_preserves_totals_and_fills_shards(table):
    quotas = [(0, 5000), (1, 0), (2, 1), (3, 1203)]
    sources = table("source_no int, blocks bigint", quotas)
    shard_quotas = split_quotas(sources, MixConfig(blocks_per_shard=10))
    assert_rows_equal(
        shard_quotas.groupBy("source_no").sum("blocks"),
        [row for row in quotas if row[1]],
    )
    full_shards = [(shard, 10) for shard in range(620)]
    assert_rows_equal(
        shard_quotas.groupBy("shard").sum("blocks"), [*full_shards, (620, 4)]
    )


def test_split_quotas_scales_to_many_sources(spark):
    sources = spark.range(40_000).selectExpr("int(id) AS source_no", "id % 3 AS blocks")
    shard_quotas = split_quotas(sources, MixConfig(blocks_per_shard=1000))
    assert_rows_equal(
        shard_quotas.groupBy("source_no").sum("blocks"),
        sources.filter("blocks > 0").collect(),
    )
    assert (
        shard_quotas.groupBy("shard")
        .sum("blocks")
        .filter("`sum(blocks)` = 1000")
        .count()
        == 39
    )


@pytest.mark.parametrize("budget", [0.3, 1.2, 5])
def test_each_source_meets_target_word_count(table, spread_out, budget):
    rows = make_corpus()
    sizes = Counter()
    sampled_words = Counter()
    for _, body, source in rows:
        sizes[source] += len(plain.split_on_whitespace(body))
    targets = plain.allocate_budget(sizes, WEIGHTS, budget, 2)
    config = MixConfig(budget, max_epochs=2, block_words=50, blocks_per_shard=8)
    usage = plan_mix(table(SOURCE_DOCS_SCHEMA, rows), WEIGHTS, config).usage().collect()
    assert len(usage) == len(rows)
    for row in usage:
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row["size"]
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_shards_are_complete_shuffled_and_independent_of_partitioning(table, configure):
    docs = table(SOURCE_DOCS_SCHEMA, make_corpus())
    originals = {row[0]: row[1] for row in make_corpus()}
    mixed_df = mix_sources(docs, WEIGHTS, RECIPE)
    assert "Python" not in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert all(
        row.text.split() == originals[row.doc_id].split()[: row.taken] for row in rows
    )
    assert sum(row.text != originals[row.doc_id] for row in rows) <= len(WEIGHTS)
    shards = {row.shard for row in rows}
    assert len(shards) > 15
    for shard in shards:
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
    assert sum(a.source != b.source for a, b in zip(rows, rows[1:])) > len(rows) / 3

    configure({"spark.sql.shuffle.partitions": "7"})
    assert_rows_equal(mix_sources(docs.repartition(5), WEIGHTS, RECIPE), rows)


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(table):
    docs = table("source string", ["😀", "\uffff", "b", "B", None, "b"])
    expected = [("B", 5.0), ("b", 2.0), ("\uffff", 1.0), ("😀", 5.0), (None, 2.0)]
    assert_rows_equal(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_edge_case_ids_duplicate_rows_and_column_name_collisions(table):
    rows = [(None, "a b", "s", "x"), (1, "c", "s", "y"), (1, "d", "s", "z")]
    docs = table(f"{SOURCE_DOCS_SCHEMA}, _key string", rows + rows).withColumn(
        "shard", lit("old")
    )
    mixed_df = mix_sources(docs, {"s": 1}).select(
        "doc_id", "text", "source", "_key", "shard"
    )
    assert_rows_equal(mixed_df, [(*row, 0) for row in rows])


def test_truncates_long_text_to_target_word_count(table):
    words = random_words(1, 200_000)
    mixed_df = mix_sources(
        table(SOURCE_DOCS_SCHEMA, [(1, text(words), "s")]),
        {"s": 1},
        MixConfig(budget=0.75),
    )
    assert_rows_equal(mixed_df.select("text"), [(text(words[:150_000]),)])


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_produces_empty_mix(table, rows):
    docs = table(SOURCE_DOCS_SCHEMA, rows)
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).collect() == []
    assert [row.taken for row in plan_mix(docs, {}).usage().collect()] == [0] * len(
        rows
    )
