import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tallyframe.llm.support import tokens
from tallyframe.llm.support.arrays import merge_intervals, prefix_scan
from tallyframe.llm.support.groups import (
    connected_components,
    with_group_totals,
    with_shuffled_offsets,
)
from tallyframe.llm.support.text import find_matches, replace_spans
from tests.compare import assert_rows_equal, column_values
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_WORDS, random_texts

TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from([*EDGE_CASE_WORDS, " ", "\n"])).map("".join)
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_words_are_truncated_by_code_points(texts, length):
    words = tokens.split_words(
        pa.array(texts, pa.string()), tokens.WHITE_SPACE
    ).truncated(length)
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [
        word[:length] for text in texts for word in re.findall("[^ \n]+", text or "")
    ]


@settings(deadline=None)
@given(TEXTS)
def test_words_match_reference_and_map_one_to_one_to_hashes(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    words = tokens.split_words(batch, tokens.WHITE_SPACE)
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [
        word for text in texts for word in plain.split_on_whitespace(text)
    ]
    assert words.counts.tolist() == [
        len(plain.split_on_whitespace(text)) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=8)), st.integers(1, 4))
def test_rolling_hashes_match_polynomial_hash_of_each_window(segments, width):
    values = np.array([value for segment in segments for value in segment], np.uint64)
    offsets = tokens.counts_to_offsets(np.array([len(segment) for segment in segments]))
    hashes, _ = tokens.rolling_hashes(values, offsets, width, 12345)
    assert hashes.tolist() == [
        sum(value * 12345**power for power, value in enumerate(window)) % 2**64
        for segment in segments
        for window in plain.ngrams(segment, width)
    ]


def test_prefix_scan_returns_cumulative_sums_for_each_length(table):
    arrays = [list(range(1, size + 1)) for size in range(20)]
    sums_df = table("v array<int>", [(values,) for values in arrays]).select(
        prefix_scan(col("v"))
    )
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_merges_overlapping_and_nested_but_not_adjacent_intervals(table):
    spans_df = table(
        "s array<struct<start int, end int>>", [([(0, 9), (1, 2), (8, 10), (10, 11)],)]
    )
    assert spans_df.select(merge_intervals(col("s"))).first()[0] == [(0, 10), (10, 11)]


def test_find_and_replace_use_code_point_offsets(table):
    texts = random_texts([*EDGE_CASE_WORDS, "b", " "], 200, 12)
    matches_col = find_matches(col("t"), lit("a+"))
    replaced_col = replace_spans(col("t"), matches_col, lambda _: lit("#"))
    for text, matches, replaced_text in (
        table("t string", texts).select("t", matches_col, replaced_col).collect()
    ):
        assert matches == [
            (*match.span(), match[0]) for match in re.finditer("a+", text)
        ]
        assert replaced_text == re.sub("a+", "#", text)


def test_group_totals_distribute_skewed_key_across_partitions(
    spark, spread_out, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(9000).withColumn("k", expr("if(id < 8000, 0, id)"))
    joined_df = with_group_totals(df, "k", {"n": (F.sum, lit(1))}, "id", col("n") > 1)
    partition_counts = joined_df.groupBy("n", spark_partition_id()).count().collect()
    assert {row.n for row in partition_counts} == {8000} and sum(
        row["count"] for row in partition_counts
    ) == 8000
    assert max(row["count"] for row in partition_counts) < 2500


def test_shuffled_offsets_are_contiguous_per_group_and_independent_of_partitioning(
    spark, configure
):
    df = spark.range(300).selectExpr("id", "id % 2 AS k", "id % 7 + 1 AS size")
    results = []
    for num_partitions in ("1", "13"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        offsets_df = with_shuffled_offsets(
            df, "k", col("id"), col("size"), "at", seed=3
        )
        results.append(offsets_df.filter("k = 1").orderBy("at").collect())
    assert results[0] == results[1] != sorted(results[0], key=lambda row: row.id)
    sizes = [row["size"] for row in results[0]]
    assert [row.at for row in results[0]] == [0, *accumulate(sizes)][:-1]


@pytest.mark.parametrize("shape", ["chain", "random"])
def test_connected_components_match_reference_implementation(table, shape):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)]
    if shape == "random":
        edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [
            (5, 5)
        ]
    components = plain.components(range(200), edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(table("a bigint, b bigint", edges)), expected
    )


def test_empty_edge_list_returns_no_components(table):
    assert (
        column_values(connected_components(table("a bigint, b bigint", [])), "node")
        == []
    )
