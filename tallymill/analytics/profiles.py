"""Data profiling: exact column statistics and low-cost summaries of large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    percentile_approx,
    posexplode,
)

from tallymill.functions.periods import explode_periods, reporting_month
from tallymill.functions.quoting import is_in_sql, literal_list
from tallymill.functions.text import clean_text
from tallymill.operators.dates import parse_date_dayfirst
from tallymill.operators.rows import with_pushdown_barrier

# 2**14 registers give a standard error of 0.8% in about 8 KB per sketch.
_SKETCH_LG_CONFIG_K = 14
_SKETCH_COLUMNS = {
    "approx_orders": "order_id",
    "approx_customers": "customer_full_name",
}
_VALUE_BUCKETS = 2**12


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return missing, padded and distinct counts, maximum length and mode per string column.

    All columns are profiled in a single scan by counting per column and normalized value.
    """
    value_counts = (
        df.select(posexplode(array(*columns)).alias("place", "cell"))
        .withColumn("value", clean_text("cell"))
        .groupBy("place", "value")
        .agg(count("*").alias("cells"), expr("count_if(value != cell) AS padded"))
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    placeholders = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0", "0"
    )
    return (
        value_counts.union(placeholders)
        .groupBy("place")
        .agg(
            F.sum("cells").alias("row_count"),
            expr("sum(if(value IS NULL, cells, 0)) AS missing_count"),
            F.sum("padded").alias("padded_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
            expr("min(nvl2(value, struct(-cells AS rank, value), NULL)) AS top"),
        )
        .selectExpr(
            f"array({literal_list(columns)})[place] AS column_name",
            "* EXCEPT (place, top)",
            "top.value AS top_value",
            "-top.rank AS top_count",
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's values with a relative frequency of at least ``min_support``, with counts.

    The first pass counts occurrences per hash bucket. A frequent value's bucket must also meet the
    threshold, so the second pass counts only values in those buckets. This prunes rare values,
    which make up most of the distinct values, before the shuffle. The counts are exact.
    """
    unpivoted = df.select(
        posexplode(array(*columns)).alias("place", "cell_value")
    ).dropna()
    bucket = f"place * {_VALUE_BUCKETS} + (hash(cell_value) & {_VALUE_BUCKETS - 1})"
    is_frequent = col("count") >= round(min_support * df.count(), 6)
    frequent_buckets = (
        unpivoted.groupBy(expr(bucket).alias("bucket")).count().filter(is_frequent)
    )
    bucket_ids = frequent_buckets.agg(collect_list("bucket")).first()[0]
    return (
        unpivoted.filter(is_in_sql(bucket, bucket_ids))
        .groupBy("place", "cell_value")
        .count()
        .filter(is_frequent)
        .selectExpr(
            f"array({literal_list(columns)})[place] AS column_name",
            "cell_value",
            "count AS approx_count",
        )
    )


def build_monthly_sketches(raw: DataFrame) -> DataFrame:
    """Build bounded-size HyperLogLog sketches of orders and customers per month of the raw feed."""
    parsed = with_pushdown_barrier(
        parse_date_dayfirst(raw, "transaction_timestamp", "moment"), ["moment"]
    )
    values = (
        clean_text(source_col).alias(name)
        for name, source_col in _SKETCH_COLUMNS.items()
    )
    return (
        parsed.dropna(subset=["moment"])
        .select(reporting_month("moment"), *values)
        .groupBy("reporting_month")
        .agg(
            *(
                hll_sketch_agg(name, _SKETCH_LG_CONFIG_K).alias(name)
                for name in _SKETCH_COLUMNS
            )
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders and customers per month, quarter and year."""
    return (
        sketches.select(
            explode_periods("reporting_month", ("month", "quarter", "year")),
            *_SKETCH_COLUMNS,
        )
        .groupBy("grain", "period_start")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            )
        )
    )


def order_value_quantiles(sales: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the p50, p90 and p99 of ``total`` per product and month.

    Each estimate is an observed total, with a relative rank error of at most 1 / ``accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("total", list(quantiles.values()), accuracy)
    return (
        sales.groupBy("product", reporting_month("order_date"))
        .agg(count("*").alias("order_count"), estimates.alias("estimates"))
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )
