"""Physical query plans have the structure required to scale to large inputs."""

import re

import pytest

from tallymill.analytics.monthly import monthly_revenue_report
from tallymill.plans import audits, cleaning, files, loading, revenue, transactions
from tallymill.sources import stored_table
from tallymill.workspace import materialize
from tests.support.settings import session_settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(plan_fn, mode="simple"):
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            plan_fn(spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_parses_once_in_jvm_and_partially_aggregates_before_shuffle(plan_of):
    plan = plan_of(cleaning.format_clean_output)
    assert "Python" not in plan
    assert (
        plan.count("FileScan") == plan.count("Exchange hashpartitioning(order_id") == 1
    )
    assert plan.count("january|february") == 2
    assert "partial_min_by" in plan


def test_monthly_report_prunes_columns_and_aggregates_before_window(plan_of):
    plan = plan_of(revenue.monthly_revenue_report)
    assert "ReadSchema: struct<order_date:date,total:decimal(14,2)>" in plan
    assert plan.count("Window ") == 1
    assert plan.index("Exchange SinglePartition") < plan.index("HashAggregate")


def test_report_after_upsert_uses_single_scan_without_join(spark, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(lambda *args: monthly_revenue_report(loading.load_sales(*args)))
    assert "Join" not in plan and plan.count("FileScan") == 1


@pytest.mark.parametrize(
    ("pushed_keys", "step"), [(0, "BroadcastHashJoin"), (9, "[In(order_id")]
)
def test_small_key_set_lookup_avoids_shuffle(plan_of, monkeypatch, pushed_keys, step):
    def look_up_keys(spark, data_dir):
        table = loading.copy_sales_table(spark, data_dir)
        return table.matching(materialize(table.read().limit(5), "delivery"))

    monkeypatch.setattr(stored_table, "PUSHED_KEYS", pushed_keys)
    plan = plan_of(look_up_keys)
    assert step in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "run",
    [
        cleaning.parse_date_freeform,
        cleaning.preview_top_n,
        cleaning.tidy_cells,
        audits.ambiguous_date_audit,
        audits.cleaning_revenue_gain,
        files.infer_csv_types,
        loading.conform_to_table,
        transactions.revenue_recovery,
        transactions.transaction_defect_report,
    ],
)
def test_parser_codegen_stays_below_jit_method_size_limit(plan_of, run):
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(run, "codegen"))
    ]
    assert 0 < min(method_sizes) <= max(method_sizes) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "run",
    [
        revenue.monthly_revenue_report,
        revenue.sort_months_desc,
        transactions.transaction_mom_report,
    ],
)
def test_reports_are_sorted_by_month_descending(spark, small_dir, run):
    months = [row.reporting_month for row in run(spark, small_dir).collect()]
    assert months == sorted(months, reverse=True)
