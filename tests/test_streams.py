"""Tests that streaming jobs recover from failures without losing or duplicating rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tallymill.analytics.monthly import monthly_revenue_report
from tallymill.jobs.tables import sales_table
from tallymill.streaming import cleaning, corrections, growth
from tallymill.streaming.deliveries import (
    start_foreach_batch,
    replay,
    create_aggregation_session,
    read_parquet_stream,
)
from tests.support.frames import frame, make_raw_sales_df, collect_sorted


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Run a job on two micro-batches, injecting one failure right after the second is written.

    Spark has not yet committed that batch to the checkpoint, so the restarted job reprocesses it.
    """

    def run(start_query, table, first_df, second_df):
        input_dir = f"{tmp_path}/inbox"
        checkpoint = f"{tmp_path}/checkpoint"

        def process_available():
            start_query(
                read_parquet_stream(spark, input_dir, first_df.schema), checkpoint
            ).awaitTermination()

        def fail_after(write_fn):
            def wrapper(*args, **side_tables):
                write_fn(*args, **side_tables)
                raise InterruptedError("stopped")

            return wrapper

        first_df.coalesce(1).write.parquet(input_dir)
        process_available()
        assert not table.read().isEmpty()
        second_df.coalesce(1).write.parquet(input_dir, mode="append")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stop"
        ):
            patch.setattr(table, "upsert", fail_after(table.upsert))
            patch.setattr(table, "replace", fail_after(table.replace))
            process_available()
        process_available()

    return run


@pytest.fixture
def correction_deliveries(spark):
    first_df = make_raw_sales_df(
        spark, {"row_id": 1, "batch_id": 5}, {"row_id": 2, "order_id": "B"}
    )
    second_df = make_raw_sales_df(
        spark,
        {"row_id": 3, "batch_id": 4, "total": "999"},
        {"row_id": 4, "order_id": "B", "order_date": "2025-07-01", "total": "30"},
        {"row_id": 5, "batch_id": 9, "total": "?"},
        {"row_id": 6, "batch_id": 9, "total": "1e12"},
    )
    return first_df, second_df


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_micro_batches(spark, tmp_path, files):
    batches = []
    spark.range(0, 300, 1, files).write.parquet(f"{tmp_path}/table")
    stream = replay(spark, f"{tmp_path}/table", "id")
    query = start_foreach_batch(
        stream, lambda df: batches.append(collect_sorted(df)), f"{tmp_path}/done"
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == [(row_id,) for row_id in range(300)]


def test_aggregation_session_does_not_modify_parent_config(spark):
    agg_session = create_aggregation_session(spark)
    for key in ("spark.sql.session.timeZone", "spark.checkpoint.dir"):
        assert agg_session.conf.get(key) == spark.conf.get(key)
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, agg_session)
    ] == ["8", "4"]


def test_cleaning_keeps_lowest_valid_row_id_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    table = cleaning.get_cleaned_table(spark, f"{tmp_path}/table")
    deliver(
        lambda stream, checkpoint: cleaning.start_cleaning(stream, table, checkpoint),
        table,
        make_raw_sales_df(spark, {"row_id": 5}, {"row_id": 6, "order_id": "B"}),
        make_raw_sales_df(
            spark,
            {"row_id": 1, "price": "0"},
            {"row_id": 2},
            {"row_id": 7, "order_id": "B"},
        ),
    )
    assert collect_sorted(table.read(), "order_id", "row_id") == [("A", 2), ("B", 6)]


def test_reject_monitor_counts_late_rows_once(spark, tmp_path, deliver):
    def make_batch(received_at, *rows):
        return make_raw_sales_df(spark, *rows).withColumn(
            "received_at", lit(received_at).cast("timestamp_ntz")
        )

    table = cleaning.get_reject_counts_table(spark, f"{tmp_path}/table")
    deliver(
        lambda stream, checkpoint: cleaning.start_reject_monitor(
            stream, table, checkpoint
        ),
        table,
        make_batch("2025-06-13 23:59:59", {}),
        make_batch("2025-06-07 00:00:00", {"region": "?"}),
    )
    assert collect_sorted(
        table.read(), "window_start", "rows_read", "bad_region", "invalid_pct"
    ) == [
        *((date(2025, 6, day), 1, 1, 100) for day in range(1, 7)),
        (date(2025, 6, 7), 2, 1, 50),
        *((date(2025, 6, day), 1, 0, 0) for day in range(8, 14)),
    ]


def test_late_transaction_updates_next_month_growth(spark, tmp_path, deliver):
    def make_transactions_df(*months):
        rows = [(datetime(2025, month, 1), Decimal(100)) for month in months]
        return frame(
            spark, "transaction_timestamp timestamp_ntz, revenue decimal(14,2)", rows
        )

    table = growth.get_growth_table(spark, f"{tmp_path}/table")
    deliver(
        lambda stream, checkpoint: growth.start_growth_report(
            stream, table, checkpoint
        ),
        table,
        make_transactions_df(1, 3),
        make_transactions_df(1),
    )
    assert collect_sorted(table.read()) == [
        (date(2025, 1, 1), 200, None, None),
        (date(2025, 3, 1), 100, 200, -50),
    ]


def test_older_correction_does_not_overwrite_newer(
    spark, tmp_path, deliver, correction_deliveries
):
    table = sales_table(spark, f"{tmp_path}/table")
    quarantine = corrections.get_quarantine_table(spark, f"{tmp_path}/aside")
    deliver(
        lambda stream, checkpoint: corrections.start_upserts(
            stream, table, quarantine, checkpoint
        ),
        table,
        *correction_deliveries,
    )
    assert collect_sorted(table.read(), "order_id", "total", "last_batch_id") == [
        ("A", 20, 5),
        ("B", 30, 1),
    ]
    assert collect_sorted(quarantine.read(), "row_id", "status", "total") == [
        (5, "invalid", "?"),
        (6, "unfit", "1e12"),
    ]


def test_restated_report_matches_full_recompute(
    spark, tmp_path, deliver, correction_deliveries
):
    table = sales_table(spark, f"{tmp_path}/table")
    deliver(
        lambda stream, checkpoint: corrections.start_restated_report(
            stream, table, checkpoint
        ),
        table,
        *correction_deliveries,
    )
    report_df = corrections.read_restated_report(table)
    assert report_df.collect() == monthly_revenue_report(table.read()).collect()
    assert [row.current_month_revenue for row in report_df.collect()] == [30, 20]
