"""Generic column validation, row filtering and repartitioning helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.errors import MissingColumnsError
from tallymill.functions.quoting import identifier
from tallymill.functions.text import clean_text

# Below this many input splits per core, the gain in parsing parallelism outweighs the shuffle cost.
SPLITS_PER_CORE = 0.5

# The same threshold for tables that store one file per row. They have so few row groups that most
# splits are empty whenever Spark reduces the split size to use all cores.
FILE_TABLE_SPLITS_PER_CORE = 2


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, or raise ``MissingColumnsError`` listing all missing ones.

    Unlike Spark's column resolution, this check is case-sensitive.
    """
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df.selectExpr(*map(identifier, columns))


def normalize_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim ``columns`` and convert blanks and missing-value tokens to null."""
    return df.withColumns({name: clean_text(name) for name in columns})


def filter_blank_key(df: DataFrame, key: str) -> DataFrame:
    """Normalize the string column ``key`` and drop rows where the result is null."""
    return with_pushdown_barrier(normalize_cells(df, [key]), [key]).dropna(subset=[key])


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows that have a null in any of ``columns``."""
    return df.dropna(subset=list(columns))


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows where all of ``columns`` are greater than zero."""
    return df.filter(" AND ".join(f"{identifier(name)} > 0" for name in columns))


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown through ``columns`` without changing the data.

    Spark pushes a filter below a projection by inlining the projected expression, so a parsed
    column would be parsed twice or more. It never pushes a filter below the generator that
    produces the column, so the columns are passed through a single-row generator.

    Whole-stage codegen also fuses a stage into one method, and the JVM does not JIT-compile
    methods over 8000 bytes, a limit that a few parsed columns can reach. The lambda excludes the
    projection from whole-stage codegen, so it is compiled as many small methods.
    """
    other_columns = [identifier(name) for name in df.columns if name not in columns]
    barrier_sql = (
        f"inline(array_repeat(struct({', '.join(map(identifier, columns))}), _once))"
    )
    return (
        df.selectExpr("*", "aggregate(array(), 1, (once, nothing) -> once) AS _once")
        .selectExpr(*other_columns, barrier_sql)
        .selectExpr(*map(identifier, df.columns))
    )


def spread(
    df: DataFrame, *keys: str, splits_per_core: float = SPLITS_PER_CORE
) -> DataFrame:
    """Repartition a scan with few splits before costly parsing; return a larger one unchanged."""
    return (
        repartition_across_cores(df, *keys)
        if has_few_splits(df, splits_per_core)
        else df
    )


def has_few_splits(df: DataFrame, splits_per_core: float) -> bool:
    """Return whether a scan has fewer than ``splits_per_core`` input splits per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.rdd.getNumPartitions() < splits_per_core * num_cores


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` into one partition per core.

    ``keys`` should uniquely identify a row. Hash partitioning on them avoids the sort that
    round-robin partitioning requires.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
