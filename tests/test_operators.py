"""Tests for the operator code paths for large or skewed input, triggered by lowering the thresholds."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hazeline.functions import geometry, sphere
from hazeline.operators import ordered, spatial
from hazeline.operators.components import with_component
from hazeline.operators.joins import lookup, salted_join, salted_semi_join
from tests.support import options, values

BBOX_SCHEMA = "struct<minx: double, miny: double, maxx: double, maxy: double>"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key"
    )


def test_lookup_too_large_to_broadcast_uses_adaptive_skew_join(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with options(spark, skew_join_conf):
        joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_matches_unsalted_join(spark, skewed):
    right_df = spark.range(10).selectExpr("id % 5 AS key", "id AS other")
    joined_df = salted_join(skewed, right_df, ["key"], rows_per_slice=30)
    assert values(joined_df, "id", "other") == values(
        skewed.join(right_df, "key"), "id", "other"
    )


@pytest.mark.parametrize("left_rows_whole", [False, True])
def test_salted_join_distributes_key_skewed_only_on_right_side(
    spark, skewed, left_rows_whole
):
    small_df = spark.range(20).selectExpr("id div 20 AS key", "id AS other")
    joined_df = salted_join(
        small_df, skewed, ["key"], 500, left_rows_whole=left_rows_whole
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == 20 * skewed.filter("key = 0").count()
        and max(partition_sizes) <= 100_000
    )
    assert (
        joined_df.select("other", "_slice").distinct().count() == 20
    ) == left_rows_whole


def test_salted_semi_join_distributes_hot_key_without_duplicating_rows(spark, skewed):
    limits_df = spark.createDataFrame(
        [(0, 9_000), (0, 20_000), (None, 30_000)], "key bigint, below bigint"
    )
    matched_df = salted_semi_join(
        skewed, limits_df, ["key"], F.col("id") < F.col("below"), rows_per_slice=100
    )
    assert sorted(matched_df.columns) == sorted(skewed.columns)
    assert values(matched_df, "id") == values(
        skewed.filter("key = 0 AND id < 20000"), "id"
    )
    partition_sizes = values(
        matched_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) <= sum(partition_sizes) / 2


def test_range_partitioned_running_aggregates_match_single_window(skewed):
    df = skewed.filter("id < 3000").withColumn(
        "value", F.nullif(F.hash("id") % 5, F.lit(0))
    )
    aggregates = {
        "peak": ordered.max_aggregate(F.col("value")),
        "sum": ordered.total(F.col("value")),
    }
    actual_df = ordered.with_preceding(
        df, ["key"], ["id"], rows_per_window=100, **aggregates
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = F.max("value").over(window), F.coalesce(
        F.sum("value").over(window), F.lit(0)
    )
    assert values(actual_df, "id", "peak", "sum") == values(df, "id", *expected_cols)


def test_global_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with options(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = values(
            ordered.with_global_row_number(skewed, "rank", F.desc("key"), "id"),
            "rank",
            -F.col("key"),
            "id",
        )
    assert ranked == [
        (rank, *row) for rank, row in enumerate(sorted(row[1:] for row in ranked), 1)
    ]


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    node_ids = random.Random(1).sample(range(-300, 300), 600)
    chain = node_ids[:400]
    star = node_ids[400:590]
    pair = node_ids[590:592]
    isolated = node_ids[592:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        tuple(pair),
        tuple(pair[::-1]),
    ]
    nodes_df = spark.range(-300, 300).toDF("node")
    components = defaultdict(set)
    for row in with_component(
        nodes_df, spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=40
    ).collect():
        components[row.component].add(row.node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, pair, *zip(isolated)])
    )


@pytest.mark.parametrize("km", [2.0, 50.0])
def test_radius_join_is_exact_at_poles_and_antimeridian(spark, km):
    uniform = random.Random(2).uniform
    span_deg = km / 50
    points = [
        (
            math.copysign(90 - uniform(0, 3 * span_deg), uniform(-1, 1)),
            uniform(-180, 180),
        )
        for _ in range(200)
    ]
    for latitude in (0, 70):
        points += [
            (
                latitude + uniform(-span_deg, span_deg),
                uniform(-3 * span_deg, 3 * span_deg) % 360 - 180,
            )
            for _ in range(80)
        ]
    points += [(90.0, 0.0), (-90.0, 77.0), (0.0, 180.0), (0.0, -180.0)]
    left_df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points)], ["a", "latitude", "longitude"]
    )
    right_df = left_df.toDF("b", "y", "x")
    expected_df = left_df.join(
        right_df, sphere.distance_km("latitude", "longitude", "y", "x") <= km
    )
    assert values(
        spatial.join_within_km(left_df, right_df, km, ("y", "x")), "a", "b"
    ) == values(expected_df, "a", "b")


def test_bbox_join_returns_each_pair_once_for_mixed_box_sizes(spark):
    choice = random.Random(3).choice
    sizes = [0.0, 0.01, 0.25, 1.0, 30.0, 2000.0]
    coordinates = [n / 4 for n in range(-12, 12)] + [-900.0]
    origins = [(choice(coordinates), choice(coordinates)) for _ in range(150)]
    boxes = [
        (n, (x, y, x + choice(sizes), y + choice(sizes)))
        for n, (x, y) in enumerate(origins)
    ]
    left_df = spark.createDataFrame(boxes, f"a int, one {BBOX_SCHEMA}")
    right_df = left_df.toDF("b", "other")
    expected_df = left_df.join(
        right_df, geometry.boxes_intersect(F.col("one"), F.col("other"))
    )
    assert values(
        spatial.join_intersecting_boxes(left_df, right_df, "one", "other"), "a", "b"
    ) == values(expected_df, "a", "b")
