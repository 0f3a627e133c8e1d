"""Readers for input tables stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.rows import FILE_TABLE_SPLITS_PER_CORE, spread

_ROW_INDEX_COLUMN = "_metadata.row_index"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, partitioned so that parsing uses all cores even for one small file."""
    return spread(read_table(spark, data_dir, name), _ROW_INDEX_COLUMN)


def read_file_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that holds a whole file per row, parallelized as in :func:`read_raw_table`."""
    df = read_table(spark, data_dir, name)
    return spread(df, _ROW_INDEX_COLUMN, splits_per_core=FILE_TABLE_SPLITS_PER_CORE)
