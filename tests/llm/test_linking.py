"""Tests that tiling covers each candidate pair once and scales linearly for a large cluster."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.llm.linking import TILE_KEY, tiles


def test_every_pair_outside_the_largest_cluster_is_compared_once(spark):
    cluster_sql = "CASE WHEN id < 30 THEN 1 WHEN id < 40 THEN 2 END AS cluster"
    entries_df = spark.range(61).selectExpr(
        "id DIV 60 AS cell", "id AS node", cluster_sql
    )
    pair_counts = Counter()
    for (_, low, high), tile in (
        tiles(entries_df, lit(1 / 8)).toPandas().groupby(list(TILE_KEY))
    ):
        for left, right in combinations(sorted(zip(tile["node"], tile["block"])), 2):
            pair_counts[left[0], right[0]] += {left[1], right[1]} == {low, high}
    assert +pair_counts == Counter(
        pair for pair in combinations(range(60), 2) if pair[1] >= 30
    )


def test_dominant_cluster_is_not_replicated_across_tiles(spark):
    cluster_sql = "if(id < 9, NULL, 1) AS cluster"
    entries_df = spark.range(100_000).selectExpr("0 AS cell", "id AS node", cluster_sql)
    tile_sizes_df = tiles(entries_df, lit(1 / 500)).groupBy(*TILE_KEY).count()
    total_rows, max_tile_size = tile_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows < 103_000 and max_tile_size < 700
    assert tiles(entries_df.where("cluster = 1"), lit(1 / 500)).isEmpty()
