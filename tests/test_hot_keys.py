"""Skew-aware operators return the same rows as their standard Spark equivalents."""

from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tallymill.operators import joins, running
from tallymill.operators.dedup import keep_first, keep_last
from tallymill.operators.running import exact_quantiles, with_running_aggregates
from tests.support.frames import frame, collect_sorted
from tests.support.settings import session_settings

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 50% of rows share a hot key and 10% have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 97) END AS key",
        "if(id % 7 = 0, NULL, hash(id) % 100) AS amount",
    )


@pytest.fixture
def visible_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def max_partition_fraction(df):
    partition_ids = [row[0] for row in df.select(spark_partition_id(), "*").collect()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_running_aggregates_match_window_functions(skewed, visible_partitions, keys):
    amount = col("amount")
    actual_df = with_running_aggregates(
        skewed,
        keys,
        ["amount", "id"],
        sums_before={"sum": amount},
        maxima_before={"max": col("id")},
        totals={"total": amount},
    )
    ordered_window = Window.partitionBy(*keys).orderBy("amount", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        coalesce(F.sum(amount).over(preceding_window), lit(0)).alias("sum"),
        F.max("id").over(preceding_window).alias("max"),
        F.sum(amount).over(Window.partitionBy(*keys)).alias("total"),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert max_partition_fraction(actual_df) < 0.3


def test_running_sums_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_SLICE", 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        ranked_df = with_running_aggregates(
            spark.range(50_000), [], ["id"], sums_before={"rank": lit(1)}
        )
        assert ranked_df.selectExpr("count_if(rank = id)").first()[0] == 50_000


@pytest.mark.parametrize("small_rows", [100, 0], ids=["uncut", "cut"])
def test_exact_quantiles_use_lower_median(spark, monkeypatch, small_rows):
    monkeypatch.setattr(running, "SMALL_HISTOGRAM_ROWS", small_rows)
    counts = [
        ("even", 1, 2),
        ("even", 9, 2),
        ("odd", 1, 2),
        ("odd", 9, 3),
        ("one", 5, 1),
    ]
    histogram_df = frame(spark, "key string, value int, count bigint", counts)
    quantiles = {"median": Fraction(1, 2), "top": Fraction(1)}
    actual_df = exact_quantiles(histogram_df, ["key"], ["value"], quantiles)
    assert collect_sorted(actual_df) == [("even", 1, 9), ("odd", 9, 9), ("one", 5, 5)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(skewed, visible_partitions, how):
    lookup_df = (
        skewed.filter("key != '5'").groupBy("key").agg(F.min("id").alias("first"))
    )
    actual_df = joins.lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted(actual_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )
    assert how == "left_anti" or max_partition_fraction(actual_df) < 0.35


def test_broadcast_threshold_uses_session_config(spark):
    assert joins.get_broadcast_threshold(spark) == 40 * 2**20
    with session_settings(spark, {joins.BROADCAST_SETTING: "1MB"}):
        assert joins.get_broadcast_threshold(spark) == 4 * 2**20


def test_memory_estimate_counts_full_string_length(spark):
    long_text_df = spark.range(100).selectExpr("id", "repeat('x', 10000) AS text")
    assert joins.estimate_memory_bytes(long_text_df) > 100 * 10_000


def test_deduplication_preserves_whole_rows_including_nulls(spark):
    df = frame(
        spark,
        "key string, at int, value string",
        [("a", 2, "x"), ("a", 1, None), (None, 3, "y")],
    )
    assert collect_sorted(keep_first(df, ["key"], ["at"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted(keep_last(df, ["key"], ["at"])) == [
        (None, 3, "y"),
        ("a", 2, "x"),
    ]
