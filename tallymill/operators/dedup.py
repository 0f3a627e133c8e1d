"""Deduplicate rows by key or remove exact duplicates.

These use aggregations rather than window functions to handle skew: with map-side partial
aggregation, even a key covering a third of the table shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from tallymill.errors import DuplicateKeyError


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order_by`` columns."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` columns."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def dedup_exact_rows(df: DataFrame, position_col: str = "row_id") -> DataFrame:
    """Deduplicate on all columns except ``position_col``, treating nulls as equal.

    Adds the minimum position as ``first_<position_col>`` and the row count as ``copies``.
    """
    value_cols = [name for name in df.columns if name != position_col]
    first_position_col = f"first_{position_col}"
    return (
        df.groupBy(*value_cols)
        .agg(F.min(position_col).alias(first_position_col), count("*").alias("copies"))
        .select(first_position_col, "copies", *value_cols)
    )


def upsert_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`upsert_unchecked`, but reject duplicate batch keys, even in identical rows."""
    if (
        duplicate_key_count := batch.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .count()
    ):
        raise DuplicateKeyError(
            f"{duplicate_key_count} keys occur more than once in the batch"
        )
    return upsert_unchecked(target, batch, keys)


def upsert_unchecked(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``keys`` without checking for duplicate keys."""
    return (
        target.join(batch, list(keys), "left_anti")
        .select(*target.columns)
        .unionByName(batch)
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, sort_key).alias("_kept")
    )
    return deduplicated_df.select(*keys, "_kept.*").select(*df.columns)
