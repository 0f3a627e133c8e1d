"""Evaluate models and estimates on held-out data or against exact values."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallymill.analytics.profiles import estimate_distinct_by_period
from tallymill.jobs.dashboard import refresh_sketches
from tallymill.models.customer_clusters import cluster_customers
from tallymill.models.lost_revenue import impute_lost_revenue
from tallymill.models.product_spellings import learn_product_spellings
from tallymill.models.seasonality import forecast_revenue, fit_seasonal_trend
from tallymill.plans import audits, customers, revenue
from tallymill.plans.cells_sql import parsed_dates_cte, normalize_cell
from tallymill.plans.transactions_sql import CLEAN_TRANSACTIONS
from tallymill.sources.parquet import read_table
from tallymill.sources.stored_table import StoredTable
from tests.support.frames import frame, collect_sorted
from tests.support.sql_check import run_sql


def make_monthly_sales_df(spark, totals):
    rows = [
        ("R", "P", date(2020 + t // 12, t % 12 + 1, 15), Decimal(total))
        for t, total in totals.items()
    ]
    return frame(
        spark,
        "region string, product string, order_date date, total decimal(14,2)",
        rows,
    )


def seasonal_revenue(t):
    return 100 + 3 * t + 50 * (t % 12 < 3)


def test_fit_recovers_known_trend_and_seasonal_lift(spark):
    fit = fit_seasonal_trend(
        make_monthly_sales_df(spark, {t: seasonal_revenue(t) for t in range(12)})
    ).first()
    assert fit == ("P", 12, *map(pytest.approx, (100, 3, 50)))
    short_history_df = make_monthly_sales_df(spark, {0: 1, 10: 1})
    assert fit_seasonal_trend(short_history_df).first() == ("P", 11, None, None, None)
    assert forecast_revenue(short_history_df).isEmpty()


def test_forecast_extrapolates_known_pattern_despite_gaps(spark):
    totals = {t: seasonal_revenue(t) for t in range(40) if t != 7} | {13: 0}
    forecasts = collect_sorted(
        forecast_revenue(make_monthly_sales_df(spark, totals)),
        "reporting_month",
        "forecast_revenue",
    )
    assert [value for _, value in forecasts] == pytest.approx(
        [seasonal_revenue(t) for t in range(28, 52)]
    )


def test_backtest_excludes_held_out_year_from_training(spark):
    def run_backtest(scale_factor):
        totals = {
            t: seasonal_revenue(t) * (scale_factor if t >= 12 else 1) for t in range(24)
        }
        backtest_df = forecast_revenue(make_monthly_sales_df(spark, totals)).where(
            "phase = 'backtest'"
        )
        return collect_sorted(backtest_df, "reporting_month", "forecast_revenue")

    assert run_backtest(1) == run_backtest(7)


def test_backtest_outperforms_mean_baseline(spark, medium_dir):
    rows = revenue.revenue_forecast(spark, medium_dir).collect()
    backtest_rows = [row for row in rows if row.phase == "backtest"]
    backtest_start = min(row.reporting_month for row in backtest_rows)
    sales_pdf = read_table(spark, medium_dir, "sales_data").toPandas()
    first_date = sales_pdf.order_date.min()
    training_months = (
        (backtest_start.year - first_date.year) * 12
        + backtest_start.month
        - first_date.month
    )
    region_means = (
        sales_pdf[sales_pdf.order_date < backtest_start].groupby("region").total.sum()
        / training_months
    )
    assert len(rows) == 2 * len(backtest_rows) == 24 * sales_pdf.region.nunique()
    model_error = sum(
        abs(float(row.actual_revenue) - row.forecast_revenue) for row in backtest_rows
    )
    baseline_error = sum(
        abs(row.actual_revenue - region_means.get(row.region, 0))
        for row in backtest_rows
    )
    assert model_error <= 0.75 * float(baseline_error)


def test_clusters_are_compact_stable_and_deterministic(spark, medium_dir):
    rows = collect_sorted(customers.cluster_customers(spark, medium_dir))
    log_features = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    repartitioned_df = read_table(spark, medium_dir, "revenue_data").repartition(3)
    assert collect_sorted(cluster_customers(repartitioned_df)) == rows


def test_cluster_count_does_not_exceed_distinct_feature_vectors(spark):
    orders = [
        (name, datetime(2025, 1, 1), Decimal(spend))
        for name, spend in zip("abc", (-5, 0, 9))
    ]
    schema = "customer_full_name string, transaction_timestamp timestamp_ntz, revenue decimal(14,2)"
    clustered_df = cluster_customers(frame(spark, schema, orders))
    assert collect_sorted(clustered_df, "customer_name", "cluster_id") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_spelling_model_meets_rule_baseline_without_label_leakage(spark, small_dir):
    labels_df = read_table(spark, small_dir, "product_labels")
    raw_df = read_table(spark, small_dir, "raw_sales")
    result = learn_product_spellings(labels_df, raw_df)
    predictions = dict(collect_sorted(result.rows, "spelling", "predicted_product"))
    held_out_rows = run_sql(
        f"""SELECT lower({normalize_cell("product")}) AS spelling, true_product FROM product_labels
            WHERE held_out AND spelling IS NOT NULL AND true_product IS NOT NULL""",
        small_dir,
    ).to_pylist()
    accuracy = np.mean(
        [predictions[row["spelling"]] == row["true_product"] for row in held_out_rows]
    )
    assert result.model_accuracy == pytest.approx(accuracy)
    assert accuracy >= max(0.85, result.rule_accuracy)

    corrupted_labels_df = labels_df.withColumn(
        "true_product", expr("if(held_out, 'Soap', true_product)")
    )
    assert collect_sorted(
        learn_product_spellings(corrupted_labels_df, raw_df).rows
    ) == collect_sorted(result.rows)
    untrained_result = learn_product_spellings(labels_df.where("held_out"), raw_df)
    assert collect_sorted(
        untrained_result.rows.select("predicted_product").distinct()
    ) == [(None,)]


def test_revenue_imputation_outperforms_median_baseline_without_price_leakage(
    spark, medium_dir
):
    raw_df = read_table(spark, medium_dir, "raw_transactions")
    cleaned_pdf = run_sql(CLEAN_TRANSACTIONS, medium_dir).to_pandas()
    revenue_by_source = cleaned_pdf.revenue.astype(float).groupby(
        cleaned_pdf.revenue_source
    )
    baseline_mae = (
        (revenue_by_source.get_group("rebuilt") - revenue_by_source.median()["stated"])
        .abs()
        .mean()
    )

    estimates = impute_lost_revenue(raw_df)
    estimates_pdf = estimates.rows.toPandas()
    assert sorted(estimates_pdf.order_id) == sorted(
        cleaned_pdf.order_id[cleaned_pdf.revenue_source != "stated"]
    )
    assert np.isfinite(estimates_pdf.estimated_revenue).all()
    model_mae = (
        (estimates_pdf.estimated_revenue - estimates_pdf.rebuilt_revenue.astype(float))
        .abs()
        .mean()
    )
    assert estimates.mean_absolute_error == pytest.approx(model_mae)
    assert model_mae <= 0.5 * baseline_mae

    repriced_df = impute_lost_revenue(raw_df.withColumn("unit_price", lit("1"))).rows
    columns = ("order_id", "estimated_revenue")
    assert collect_sorted(repriced_df, *columns) == collect_sorted(
        estimates.rows, *columns
    )


def test_quarterly_and_yearly_counts_roll_up_from_stored_sketches(spark, tmp_path):
    rows = [(f"2025-{month:02}-01", f"order {month}", "Ada") for month in (1, 2, 2, 7)]
    schema = "transaction_timestamp string, order_id string, customer_full_name string"
    refresh_sketches(frame(spark, schema, rows), str(tmp_path))
    sketches_df = StoredTable.open(spark.newSession(), str(tmp_path)).read()
    assert sketches_df.count() == 3
    assert collect_sorted(
        estimate_distinct_by_period(sketches_df).where("grain != 'month'")
    ) == [
        ("quarter", date(2025, 1, 1), 2, 1),
        ("quarter", date(2025, 7, 1), 1, 1),
        ("year", date(2025, 1, 1), 3, 1),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    exact_counts = run_sql(
        f"""WITH {parsed_dates_cte("raw_transactions", "transaction_timestamp")}
            SELECT grain, date_trunc(grain, dayfirst)::DATE, count(DISTINCT {normalize_cell("order_id")}),
                   count(DISTINCT {normalize_cell("customer_full_name")})
            FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain
                  FROM raw_transactions JOIN dates ON transaction_timestamp = date_cell)
            WHERE dayfirst IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
        medium_dir,
    )
    approx_counts = collect_sorted(audits.approx_distinct_by_period(spark, medium_dir))
    for approx_row, exact_row in zip(
        approx_counts, exact_counts.to_pylist(), strict=True
    ):
        grain, period_start, *counts = exact_row.values()
        assert approx_row == (
            grain,
            period_start,
            *(pytest.approx(count, rel=0.05, abs=2) for count in counts),
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, awkward_dir):
    totals_by_group = defaultdict(list)
    for row in read_table(spark, awkward_dir, "sales_data").collect():
        totals_by_group[row.product, row.order_date.replace(day=1)].append(row.total)
    rows = revenue.approx_order_value_quantiles(spark, awkward_dir).collect()
    assert {row[:2]: row.order_count for row in rows} == {
        k: len(v) for k, v in totals_by_group.items()
    }
    for row in rows:
        totals = totals_by_group[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in totals
            assert sum(total < estimate for total in totals) <= (
                quantile + 0.005
            ) * len(totals)
            assert sum(total <= estimate for total in totals) >= (
                quantile - 0.005
            ) * len(totals)
