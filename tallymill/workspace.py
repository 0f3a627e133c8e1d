"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallymill.errors import ConfigurationError
from tallymill.sources.filesystem import TempDirectory

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_temp_dirs: WeakKeyDictionary[DataFrame, TempDirectory] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "block_tables", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {SHARED_DIR_CONF_KEY} to a folder on shared storage"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_temp_dir(spark: SparkSession, label: str) -> TempDirectory:
    """Create a subdirectory of the shared directory that is deleted when the application ends."""
    return TempDirectory(spark, get_shared_dir(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it.

    This truncates the lineage and lets downstream reads benefit from column pruning. The table
    exists until it is released, or the :func:`temporary_tables` block or the application ends.
    """
    return _write_temp_table(_scoped_tables.get(), rows, label)


def release(df: DataFrame) -> None:
    """Delete the files of a table created by :func:`materialize`; a no-op for other DataFrames."""
    if temp_dir := _temp_dirs.pop(df, None):
        temp_dir.discard()


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but as a context manager that releases the table on exit."""
    df = _write_temp_table(None, rows, label)
    try:
        yield df
    finally:
        release(df)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, release every table materialized within the block, including in nested calls.

    Yields a ``materialize`` bound to the enclosing scope, for results that must outlive the block.
    """
    outer_tables = _scoped_tables.get()
    inner_tables = []
    token = _scoped_tables.set(inner_tables)
    try:
        yield partial(_write_temp_table, outer_tables)
    finally:
        _scoped_tables.reset(token)
        for df in inner_tables:
            release(df)


def _write_temp_table(
    owner: list[DataFrame] | None, rows: DataFrame, label: str
) -> DataFrame:
    temp_dir = create_temp_dir(rows.sparkSession, label)
    try:
        rows.write.parquet(f"{temp_dir}/rows")
    except BaseException:
        temp_dir.discard()
        raise
    df = rows.sparkSession.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
    _temp_dirs[df] = temp_dir
    if owner is not None:
        owner.append(df)
    return df
