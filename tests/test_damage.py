"""Sampling and defect injection are exact in size, unbiased and deterministic."""

import csv
import logging
import math
from collections import Counter
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import count_if, desc, raise_error

from tallymill.analytics import transaction_audits
from tallymill.jobs.messy_sample import make_messy_sample
from tallymill.operators import defects, sampling
from tallymill.plans import damage, files
from tallymill.schemas import TRANSACTION_COLUMNS
from tests.support.frames import frame, collect_sorted
from tests.support.xlsx import build_workbook


@pytest.fixture(scope="module")
def transactions(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/revenue_data.parquet").select(
        *TRANSACTION_COLUMNS
    )


@pytest.fixture(scope="module")
def originals(transactions):
    return {row.order_id: row for row in transactions.collect()}


def is_within_binomial_tolerance(successes, trials, probability):
    return (
        abs(successes - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def text(value):
    return None if value is None else str(value)


def test_sample_has_exact_size_preserves_rows_and_is_unbiased(
    spark, medium_dir, originals
):
    sample = damage.sample_exact_n(spark, medium_dir).collect()
    assert len({row.order_id for row in sample}) == len(sample) == 200
    assert all(row == originals[row.order_id] for row in sample)
    sample_counts = Counter(row.transaction_timestamp.year for row in sample)
    for year, row_count in Counter(
        row.transaction_timestamp.year for row in originals.values()
    ).items():
        assert is_within_binomial_tolerance(
            sample_counts[year], 200, row_count / len(originals)
        )


def test_small_and_large_sample_strategies_return_same_rows(transactions, monkeypatch):
    def collect_sample(seed=1):
        return collect_sorted(
            sampling.sample_exact_n(transactions, ["order_id"], 500, seed), "order_id"
        )

    top_k_sample = collect_sample()
    monkeypatch.setattr(sampling, "TOP_K_ROWS", 0)
    monkeypatch.setattr(sampling, "_FINALISTS", 1)
    assert collect_sample() == top_k_sample != collect_sample(seed=2)


def test_sample_flags_handle_empty_and_oversized_samples(spark):
    fractions = {"none": Fraction(1, 100), "all": Fraction(2), "some": Fraction(1, 3)}
    flagged_df = sampling.with_sample_flags(spark.range(20), ["id"], fractions)
    assert flagged_df.agg(*map(count_if, fractions)).first() == (0, 20, 6)
    assert sampling.with_sample_flags(spark.range(0), ["id"], fractions).isEmpty()


def test_corruption_is_independent_of_row_order_and_partitioning(transactions):
    shuffled_df = transactions.repartition(5).sortWithinPartitions(desc("revenue"))
    assert collect_sorted(defects.corrupt_transactions(shuffled_df)) == collect_sorted(
        defects.corrupt_transactions(transactions)
    )


def test_inject_missing_values(spark, medium_dir, originals):
    result_df = damage.inject_missing_values(spark, medium_dir)
    rows = result_df.collect()
    row_count = len(originals)
    assert len(rows) == row_count
    assert sum(row.id_nulled for row in rows) == row_count * 5 // 100
    assert sum(row.name_blanked for row in rows) == row_count * 75 // 1000
    assert is_within_binomial_tolerance(
        sum(row.id_nulled and row.name_blanked for row in rows), row_count, 0.05 * 0.075
    )
    for row in rows:
        original = originals[row.order_id]
        assert row.transaction_id == (
            None if row.id_nulled else original.transaction_id
        )
        assert row.customer_full_name == (
            "   " if row.name_blanked else original.customer_full_name
        )
    for single_defect_df in (
        damage.inject_nulls(spark, medium_dir),
        damage.inject_blanks(spark, medium_dir),
    ):
        assert collect_sorted(single_defect_df) == collect_sorted(
            result_df, *single_defect_df.columns
        )


def test_inject_bad_numbers(spark, medium_dir, originals):
    rows = damage.inject_bad_numbers(spark, medium_dir).collect()
    row_count = len(originals)
    revenue_counts = Counter(row.revenue for row in rows)
    assert (
        revenue_counts["FREE"]
        == sum(row.unit_price == "?" for row in rows)
        == row_count * 25 // 1000
    )
    assert is_within_binomial_tolerance(
        row_count * 4 // 100 - revenue_counts["#N/A"], row_count, 0.04 * 0.025
    )
    for row in rows:
        assert row.revenue in ("FREE", "#N/A", text(originals[row.order_id].revenue))
        assert row.unit_price in ("?", text(originals[row.order_id].unit_price))


def test_inject_format_noise(spark, medium_dir, originals):
    result_df = damage.inject_format_noise(spark, medium_dir)
    defect_counts = Counter()
    for order_id, timestamp, product, country in result_df.collect():
        original = originals[order_id]
        original_ts, original_product, original_country = (
            original[column] for column in result_df.columns[1:]
        )
        defect_counts[
            {
                f"{original_ts:%d/%m/%Y}": "day first",
                f"{original_ts:%Y-%m-%d %H:%M:%S}": None,
            }[timestamp]
        ] += 1
        case_variants = (
            {original_product.lower(): "lower", original_product.upper(): "upper"}
            if original_product
            else {}
        )
        defect_counts[(case_variants | {original_product: None})[product]] += 1
        defect_counts[
            {f"  {original_country}  ": "padded", original_country: None}[country]
        ] += 1
    for defect, rate in {
        "day first": 0.05,
        "lower": 0.10,
        "upper": 0.09,
        "padded": 0.10,
    }.items():
        assert is_within_binomial_tolerance(defect_counts[defect], len(originals), rate)
    for inject in (
        damage.inject_date_formats,
        damage.inject_case_noise,
        damage.inject_padding,
    ):
        single_defect_df = inject(spark, medium_dir)
        assert collect_sorted(single_defect_df) == collect_sorted(
            result_df, *single_defect_df.columns
        )


def test_injected_date_formats_preserve_timestamp_in_dst_gap(spark):
    rows = [(row_id, datetime(2025, 3, 9, 2, 30, 0, 999_999)) for row_id in range(100)]
    rates = dict.fromkeys(("day_first_rate", "month_name_rate", "missing_rate"), 0.25)
    result_df = defects.inject_date_formats(
        frame(spark, "id int, at timestamp_ntz", rows), "at", ["id"], **rates
    )
    assert {timestamp for _, timestamp in result_df.collect()} == {
        "09/03/2025",
        "Mar 09 2025",
        "N/A",
        "2025-03-09 02:30:00",
    }


def test_recovery_simulation_recomputes_revenue_from_components(
    spark, medium_dir, originals
):
    rows = damage.damage_recovery_drill(spark, medium_dir).collect()
    assert len(rows) == len(originals)
    for row in rows:
        *_, price, quantity, discount, tax, shipping, revenue = originals[row.order_id]
        if revenue is not None and not row.revenue_damaged:
            expected = revenue, "intact"
        elif row.price_damaged or None in (price, quantity, discount, tax, shipping):
            expected = None, "lost"
        else:
            recomputed = price * quantity - discount + tax + shipping
            expected = recomputed, {None: "unverified", recomputed: "recovered"}.get(
                revenue, "wrong"
            )
        assert (row.true_revenue, row.cleaned_revenue, row.outcome) == (
            revenue,
            *expected,
        )
    assert {row.outcome for row in rows} >= {"intact", "lost", "recovered"}


def test_messy_sample_has_standard_defects(spark, medium_dir):
    source_rows = {
        row[:2]: row for row in files.scan_excel(spark, medium_dir).collect()
    }
    rows = damage.make_messy_transactions(spark, medium_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 200
    value_counts = Counter(
        value for row in rows for value in (row.revenue, row.unit_price)
    )
    assert value_counts["FREE"] == value_counts["?"] == 5
    assert 3 <= value_counts["#N/A"] <= 8
    assert sum(row.transaction_id is None for row in rows) >= 10
    assert sum(row.customer_full_name == "   " for row in rows) >= 15
    for row in rows:
        for column in ("order_id", "sales_channel", "quantity", "tax_amount"):
            assert row[column] == text(source_rows[row[:2]][column])


def test_undersized_source_uses_all_rows_and_logs_warning(spark, tmp_path, caplog):
    (tmp_path / "few.xlsx").write_bytes(
        build_workbook({n: {"order_id": f"O-{n}"} for n in (2, 3, 4)})
    )
    with caplog.at_level(logging.WARNING):
        sample = make_messy_sample(spark, f"{tmp_path}/few.xlsx", f"{tmp_path}/messy")
    assert "only 3" in caplog.text
    assert (sample.row_count, sample.column_count) == (3, 15)
    (part_file,) = tmp_path.glob("messy/part-*")
    header, *records = csv.reader(part_file.read_text().splitlines())
    assert tuple(header) == TRANSACTION_COLUMNS
    assert [record[-1] for record in records] == ["FREE"] * 3


def test_simulated_recovery_does_not_read_ground_truth(transactions, monkeypatch):
    def collect_recovered_revenue():
        simulation_df = transaction_audits.simulate_revenue_recovery(transactions)
        return collect_sorted(simulation_df, "order_id", "cleaned_revenue")

    def recover_without_ground_truth(corrupted_df):
        return original_recover(
            corrupted_df.withColumn(
                "true_revenue", raise_error("peeked").cast("double")
            )
        )

    expected = collect_recovered_revenue()
    original_recover = transaction_audits.recover_revenue
    monkeypatch.setattr(
        transaction_audits, "recover_revenue", recover_without_ground_truth
    )
    assert collect_recovered_revenue() == expected
