"""Tests for Excel workbook ingestion. The corrupt workbooks are synthetic test data."""

import random
from datetime import date
from decimal import Decimal

import pytest
from tallymill.jobs.end_to_end import run_workbooks
from tallymill.jobs.tables import transaction_table
from tallymill.plans import files
from tallymill.plans.revenue_sql import monthly_report
from tests.support.frames import frame, collect_sorted
from tests.support.sql_check import assert_matches_sql
from tests.support.xlsx import RawCell, build_workbook

ERROR = RawCell('t="e"><v>#N/A</v>')


def test_load_is_idempotent_and_keeps_first_valid_row_of_last_workbook(spark, tmp_path):
    def make_order(revenue):
        return {"order_id": "A", "transaction_timestamp": 45817, "revenue": revenue}

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.xlsx").write_bytes(build_workbook({2: make_order(1)}))
    (input_dir / "2.xlsx").write_bytes(
        build_workbook({2: {"order_id": "A"}, 3: make_order(2), 4: make_order(3)})
    )
    (input_dir / "3.xlsx").write_bytes(b"")
    table = transaction_table(spark, f"{tmp_path}/table")
    for _ in range(2):
        result = run_workbooks(spark, str(input_dir), table)
        assert collect_sorted(result.report) == [
            (date(2025, 6, 1), 1, Decimal(2), None, None)
        ]
        assert collect_sorted(result.refused) == [
            (f"file:{input_dir}/3.xlsx", "unreadable")
        ]


def test_sample_workbooks_report_matches_reference_sql(spark, awkward_dir, tmp_path):
    files.scan_excel(spark, awkward_dir).write.parquet(f"{tmp_path}/scanned.parquet")
    orders_sql = """(SELECT * FROM scanned
        WHERE order_id IS NOT NULL AND transaction_timestamp IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY workbook_id DESC, row_no) = 1)"""
    report_sql = monthly_report(orders_sql, "transaction_timestamp", "revenue")
    actual_df = files.workbooks_end_to_end(spark, awkward_dir)
    assert not actual_df.isEmpty()
    assert_matches_sql(
        actual_df,
        f"SELECT * EXCLUDE ytd_cumulative_revenue FROM ({report_sql})",
        tmp_path,
    )
