"""Lookup joins that handle skewed join keys.

All joins here expect ``lookup_df`` to have one row per key, and ``how`` to be ``inner``, ``left``,
``left_semi`` or ``left_anti``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    try_element_at,
)

from tallymill.functions.quoting import literal_map
from tallymill.workspace import materialize

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# Spark's threshold is meant for compressed files; a hash table is larger by roughly this factor.
_MEMORY_EXPANSION_FACTOR = 4

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16
_BYTES_PER_JSON_BYTE = 4

# Salted join sizing: target splits per task, and hash buckets per split for measuring skew.
_SPLITS_PER_TASK = 8
_BUCKETS_PER_SPLIT = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup_df``, then use a broadcast join if it is small or a salted join if not.

    Adaptive query execution is not enough: it cannot split a skewed join if one side is an
    aggregate.
    """
    materialized_df = materialize(lookup_df, "lookup")
    return broadcast_or_salted_join(
        df, materialized_df, join_keys, how, estimate_memory_bytes(materialized_df)
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    lookup_bytes: int,
) -> DataFrame:
    """Join like :func:`lookup_join`, given ``lookup_bytes`` as an upper bound on the lookup size."""
    if lookup_bytes <= get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Join on ``join_keys``, salting each skewed hash bucket in proportion to its row count.

    Rows are counted per bucket rather than per key, so the statistics stay small at any key
    cardinality. Only lookup rows in skewed buckets are replicated. Counting takes an extra pass
    over ``df``, unless ``row_keys`` provides a cheaper source of approximately the same keys.
    """
    num_splits = _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = pmod(F.hash(*join_keys), lit(_BUCKETS_PER_SPLIT * num_splits))
    bucket_counts_df = (
        (df if row_keys is None else row_keys).groupBy(bucket.alias("bucket")).count()
    )
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy())
    salt_counts_df = bucket_counts_df.select(
        "bucket", ceil(row_fraction * num_splits).alias("ways")
    )
    # Each skewed bucket holds over 1 / num_splits of the rows, so fewer than num_splits are collected.
    skewed_buckets = dict(salt_counts_df.filter("ways > 1").collect())
    if not skewed_buckets:
        return df.join(lookup_df, list(join_keys), how)

    num_salts = coalesce(
        try_element_at(expr(literal_map(skewed_buckets)), bucket), lit(1)
    )
    # Derive the salt from the row's content so that partitioning is deterministic on task retries.
    scalar_columns = [name for name, dtype in df.dtypes if "<" not in dtype]
    salted_df = df.withColumn("_salt", pmod(F.hash(*scalar_columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` as an in-memory hash table by scanning its rows."""
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif "<" in dtype:
            row_bytes += _BYTES_PER_JSON_BYTE * coalesce(
                octet_length(to_json(name)), lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size to broadcast, as measured by :func:`estimate_memory_bytes`.

    This is 40 MB by default, and negative if broadcasting is disabled.
    """
    size, unit = re.match(
        r"(-?\d+)([kmgt]?)", spark.conf.get(BROADCAST_SETTING).lower()
    ).groups()
    return (
        _MEMORY_EXPANSION_FACTOR
        * int(size)
        * 1024 ** ("", "k", "m", "g", "t").index(unit)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
