"""File stream sources and ``foreachBatch`` helpers for processing micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallymill.sources.binary_files import count_input_files
from tallymill.workspace import create_temp_dir, temporary_tables

# State is only one row per day or month, and each state partition writes a file per micro-batch.
STATE_PARTITIONS = 4


def create_aggregation_session(spark: SparkSession) -> SparkSession:
    """Copy the session for building a stream to pass to :func:`start_aggregate_foreach_batch`.

    The copy uses few shuffle partitions for the small state, which must not affect other jobs.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    return session


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path``, a directory or glob pattern."""
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay(
    spark: SparkSession, path: str, partition_key: str, num_batches: int = 3
) -> DataFrame:
    """Stream the Parquet table at ``path`` in ``num_batches`` micro-batches, for backfills.

    A table with enough files is streamed in place. Otherwise it is first hash-partitioned by
    ``partition_key`` into more files, so its rows arrive in arbitrary order.
    """
    df = spark.read.parquet(path)
    if count_input_files(df) < num_batches:
        path = f"{create_temp_dir(spark, 'replay')}/inbox"
        num_partitions = num_batches * spark.sparkContext.defaultParallelism
        df.repartition(num_partitions, partition_key).write.parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_parquet_stream(
        spark, path, df.schema, math.ceil(count_input_files(df) / num_batches)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start calling ``batch_handler`` on each micro-batch, resuming from ``checkpoint_dir``.

    With a ``trigger_interval`` such as ``'1 minute'``, the query runs until it is stopped. Without
    one, it terminates after processing the available data. Tables that ``batch_handler``
    materializes are released after each call.
    """
    return _build_stream_writer(
        stream_df, batch_handler, checkpoint_dir, trigger_interval
    ).start()


def start_aggregate_foreach_batch(
    aggregate_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but in complete output mode for a small aggregate."""
    return (
        _build_stream_writer(
            aggregate_df, batch_handler, checkpoint_dir, trigger_interval
        )
        .outputMode("complete")
        .start()
    )


def _build_stream_writer(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            batch_handler(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
