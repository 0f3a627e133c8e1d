"""Loads into stored tables and databases are atomic and idempotent."""

import pytest
from pyspark.sql.functions import col, median, raise_error, when

from tallymill.analytics.monthly import monthly_distinct_orders, monthly_revenue
from tallymill.errors import DuplicateKeyError
from tallymill.jobs.load_series import (
    CORRECTION_LOG,
    EXPORT_LOG,
    backfill_exports,
    replay_corrections,
)
from tallymill.jobs.monthly_totals import monthly_totals, restate_monthly_totals
from tallymill.jobs.tables import sales_table
from tallymill.operators.conform import (
    filter_valid_rows,
    filter_loadable_rows,
    validate_load_rows,
)
from tallymill.operators.dedup import upsert_by_key
from tests.support.frames import make_raw_sales_df, collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return sales_table(spark, f"{tmp_path}/sales")


@pytest.fixture(params=["table", "database"])
def target(request):
    return request.getfixturevalue(request.param)


def orders(spark, **quantities):
    return make_raw_sales_df(
        spark,
        *(
            {"order_id": order_id, "quantity": quantity}
            for order_id, quantity in quantities.items()
        ),
    )


def read_quantities(target):
    return collect_sorted(target.read(), "order_id", "quantity")


def test_interrupted_replay_resumes_from_last_commit(spark, table, monkeypatch):
    corrections_df = make_raw_sales_df(
        spark,
        {"batch_id": 1, "quantity": "1"},
        {"batch_id": 1, "quantity": "?"},
        {"batch_id": 2, "quantity": "2"},
        {"batch_id": 3, "quantity": "3"},
        {"batch_id": 3, "order_id": "B", "total": "1e12"},
    )
    original_upsert = table.upsert

    def fail_after_first_commit(df, **side_tables):
        if table.side_table(CORRECTION_LOG) is not None:
            raise InterruptedError
        original_upsert(df, **side_tables)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "upsert", fail_after_first_commit)
        replay_corrections(corrections_df, table, loads_per_commit=1)
    assert read_quantities(table) == [("A", 1)]
    assert replay_corrections(corrections_df, table) == 2
    assert replay_corrections(corrections_df, table) == 0
    assert read_quantities(table) == [("A", 2)]
    assert collect_sorted(table.side_table(CORRECTION_LOG)) == [
        (1, 2, 1, 1, None),
        (2, 1, 0, 1, None),
        (3, 2, 0, 0, "rows with a number too large: 1"),
    ]


def test_late_arriving_export_does_not_overwrite_newer_export(spark, table):
    raw_df = make_raw_sales_df(
        spark,
        {"export_id": 1, "quantity": "1"},
        {"export_id": 1, "order_id": "B"},
        {"export_id": 2, "quantity": "5"},
        {"export_id": 2, "quantity": "6"},
        {"export_id": 3, "quantity": "none"},
    )
    assert backfill_exports(raw_df.filter("export_id > 1"), table) == 2
    assert backfill_exports(raw_df, table) == 1
    assert collect_sorted(table.read(), "order_id", "quantity", "export_id") == [
        ("A", 5, 2),
        ("B", 2, 1),
    ]
    assert collect_sorted(table.side_table(EXPORT_LOG)) == [
        (1, 2, 0, 2, None),
        (2, 2, 1, 1, None),
        (3, 1, 1, 0, "no valid row"),
    ]


def test_incremental_restatement_processes_only_new_batches(
    spark, table, small_dir, tmp_path
):
    sales_df = spark.read.parquet(f"{small_dir}/sales_data.parquet")
    corrections_df = spark.read.parquet(f"{small_dir}/sales_corrections.parquet")
    is_early_batch = (
        col("batch_id") <= corrections_df.agg(median("batch_id")).first()[0]
    )
    single_run_rows = collect_sorted(
        restate_monthly_totals(corrections_df, sales_df, f"{tmp_path}/once")
    )

    restate_monthly_totals(
        corrections_df.filter(is_early_batch), sales_df, f"{tmp_path}/twice"
    )
    reprocessing_guard = when(is_early_batch, raise_error("rated again")).otherwise(
        col("total")
    )
    for _ in range(2):
        guarded_df = corrections_df.withColumn("total", reprocessing_guard)
        assert (
            collect_sorted(
                restate_monthly_totals(guarded_df, sales_df, f"{tmp_path}/twice")
            )
            == single_run_rows
        )
    table.replace(sales_df)
    replay_corrections(corrections_df, table)
    recomputed_totals = collect_sorted(monthly_revenue(table.read()))
    assert (
        collect_sorted(monthly_totals(spark, f"{tmp_path}/twice")) == recomputed_totals
    )

    restate_monthly_totals(
        corrections_df.filter(~is_early_batch), sales_df, f"{tmp_path}/late"
    )
    assert (
        collect_sorted(
            restate_monthly_totals(corrections_df, sales_df, f"{tmp_path}/late")
        )
        == single_run_rows
    )


def test_filter_valid_rows_keeps_rows_exceeding_column_limits(spark):
    raw_df = make_raw_sales_df(
        spark, {"region": "eleven long"}, {"total": "1e12"}, {"price": "?"}
    )
    assert collect_sorted(filter_valid_rows(raw_df), "row_id", "total") == [
        (0, 20),
        (1, 1e12),
    ]


def test_duplicate_order_is_counted_once_and_fails_upsert(spark):
    orders_df = filter_loadable_rows(
        validate_load_rows(make_raw_sales_df(spark, {}, {}, {"order_id": "B"}))
    )
    assert collect_sorted(monthly_distinct_orders(orders_df), "total_orders") == [(2,)]
    with pytest.raises(DuplicateKeyError):
        upsert_by_key(orders_df.limit(0), orders_df, ["order_id"])
