"""Tests that scaling matches Spark ML and clustering recovers synthetic clusters."""

import math
import random

import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql.functions import col, expr, lit, stddev_samp

from tallyframe.operators.clustering import refine_clusters
from tallyframe.operators.scaling import standard_scale
from tests.compare import column_values


@pytest.mark.parametrize(
    "with_mean, with_std", [(False, True), (True, True), (True, False)]
)
def test_scaling_matches_spark_ml(table, with_mean, with_std):
    df = table("x double", [2.0, 4.0, 9.0, -99.0])
    vectors = VectorAssembler(inputCols=["x"], outputCol="v").transform(df)
    scaler = StandardScaler(
        inputCol="v", outputCol="y", withMean=with_mean, withStd=with_std
    )
    expected = [row.y[0] for row in scaler.fit(vectors).transform(vectors).collect()]
    scaled = standard_scale(df, "x", "y", with_mean, with_std)
    assert column_values(scaled, "y") == pytest.approx(expected)


@pytest.mark.parametrize("values", [[0.1] * 1003, [7.0]])
def test_constant_values_scale_to_zero_and_missing_values_to_null(table, values):
    df = table("x double", [*values, None, math.nan]).repartition(7)
    scaled = column_values(standard_scale(df, "x", "y"), "y")
    assert scaled.count(0.0) == len(values) and scaled.count(None) == 2


def test_rounding_error_is_not_treated_as_variance(spark):
    constant = spark.range(0, 44, numPartitions=4).select(lit(0.1).alias("x"))
    assert constant.agg(stddev_samp("x")).first()[0] > 0
    assert set(column_values(standard_scale(constant, "x", "y"), "y")) == {0.0}


def cluster_labels(df, initial_labels, k):
    labelled = df.withColumn(
        "label", refine_clusters(df, ["x", "y"], initial_labels, k)
    )
    return column_values(labelled, "label")


def test_synthetic_clusters_are_recovered_and_ordered_by_first_feature(table):
    rng = random.Random(0)
    centroids = [(-10, 0), (-1, 10), (1, -10), (10, 0)]
    true_labels = [0] * 90 + [1] * 20 + [2] * 40 + [3] * 50
    rows = [
        tuple(rng.gauss(mean, 1) for mean in centroids[label]) for label in true_labels
    ]
    initial_labels = expr("int(x > -8) + int(x > 0) + int(x > 8)")
    assert (
        cluster_labels(table("x double, y double", rows), initial_labels, 4)
        == true_labels
    )


def test_clustering_iterates_until_convergence(table, monkeypatch):
    reassignment_rates = [0.0] + [0.5] * 300
    means = {0: (0.0, 0.0), 1: (1.0, 0.0)}
    monkeypatch.setattr(
        "tallyframe.operators.clustering._cluster_means",
        lambda *_: (means, reassignment_rates.pop()),
    )
    assert cluster_labels(table("x double, y double", means.values()), lit(0), 2) == [
        0,
        1,
    ]
    assert not reassignment_rates


def test_empty_clusters_are_reseeded(table):
    rows = [(0.1, 0.3)] * 97 + [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]
    assert cluster_labels(table("x double, y double", rows), lit(0), 4) == [0] * 97 + [
        1,
        2,
        3,
    ]


def test_fewer_distinct_points_than_clusters(table):
    rows = [(0.1, 0.3, i % 4) for i in range(30)] + [(1.0, 0.0, 0)]
    df = table("x double, y double, start int", rows)
    assert cluster_labels(df, col("start"), 4) == [0] * 30 + [1]


def test_clustering_rejects_infinite_features(table):
    with pytest.raises(ValueError, match="finite"):
        cluster_labels(
            table("x double, y double", [(0.0, 1.0), (math.inf, 1.0)]), lit(0), 2
        )
