"""End-to-end tests for the cleaning jobs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallymill.errors import MissingColumnsError
from tallymill.jobs.clean import (
    clean_sales_export,
    clean_sales_files,
    clean_transaction_feed,
)
from tallymill.operators.dates import parse_date_windowed
from tallymill.operators.freeform_dates import with_freeform_day
from tallymill.operators.sales_cleaning import CleaningRules, clean_sales
from tallymill.operators.standardize import ProductRule
from tallymill.plans import loading, loading_sql
from tallymill.schemas import SALES_HEADERS, TRANSACTION_COLUMNS
from tests.support.frames import HEADER, make_raw_sales_df, collect_sorted
from tests.support.settings import session_settings
from tests.support.sql_check import assert_matches_sql

# A synthetic export with deliberate data quality issues.
EXPORT_CSV = f"""Note,{HEADER}
a,A,2025-06-09,rice,Nowhere,1,10,10
b, A ,2025-06-09,rice,north,2,10,0
c,A,2025-06-09,rice,north,9,10,90
d,SO-9,25/01/02,Palm oil,WEST,3 bags,1.004,999
e,SO-10,2 Jan 2025,yams,East,1,"₦12,000,000"
f,007,2025-01-01,beans,South,1,0.004,0
g,N/A,2025-01-01,beans,South,1,1,1
"""


def read_data_lines(output_dir):
    parts = [
        part.read_text().splitlines() for part in sorted(output_dir.glob("part-*"))
    ]
    assert {lines[0] for lines in parts} == {HEADER}
    return [line for lines in parts for line in lines[1:]]


def test_export_is_cleaned_sorted_and_written(spark, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    output_dir = tmp_path / "cleaned sales"
    cleaned = clean_sales_export(spark, f"{tmp_path}/export.csv", str(output_dir))
    assert read_data_lines(output_dir) == [
        "007,2025-01-01,Beans,South,1,0.00,0.00",
        "SO-10,2025-01-02,Yam,East,1,12000000.00,12000000.00",
        "SO-9,2025-01-02,Oil,West,3,1.00,3.01",
        "A,2025-06-09,Rice,North,2,10.00,20.00",
    ]
    assert cleaned.row_count == 4
    assert [row.order_id for row in cleaned.preview] == ["007", "SO-10", "SO-9", "A"]


def test_sort_order_and_preview_are_consistent_across_part_files(spark, tmp_path):
    ids = [f"SO-{number}" for number in range(30)]
    raw_df = make_raw_sales_df(
        spark, *({"order_id": order_id} for order_id in ids)
    ).drop("row_id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        cleaned = clean_sales_export(
            spark, raw_df.withColumnsRenamed(SALES_HEADERS), str(tmp_path)
        )
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert [line.split(",")[0] for line in read_data_lines(tmp_path)] == sorted(ids)
    assert [row.order_id for row in cleaned.preview] == sorted(ids)[:10]
    assert cleaned.row_count == 30


def test_export_without_valid_rows_produces_empty_output(spark, tmp_path):
    cleaned = clean_sales_export(
        spark, make_raw_sales_df(spark, {"price": "FREE"}), str(tmp_path)
    )
    assert (cleaned.row_count, cleaned.preview, read_data_lines(tmp_path)) == (
        0,
        [],
        [],
    )


def test_error_lists_missing_columns(spark, tmp_path):
    raw_df = (
        make_raw_sales_df(spark, {}).drop("total").withColumnRenamed("region", "REGION")
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        clean_sales_export(spark, raw_df, str(tmp_path))
    assert exc_info.value.columns == ["region", "total"]


def test_custom_cleaning_rules(spark):
    rules = CleaningRules(
        ("NA", "EU"), (ProductRule("Desk"),), expected_years=(2013, 2013)
    )
    raw_df = make_raw_sales_df(
        spark, {}, {"order_date": "25/11/13", "product": "dsk", "region": "NA"}
    )
    assert collect_sorted(clean_sales(raw_df, rules)) == [
        (1, "A", date(2013, 11, 25), "Desk", "NA", 2, 10, 20)
    ]


def test_files_in_directory_are_cleaned_independently(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(EXPORT_CSV)
    (input_dir / "b.csv").write_text(
        "Total,Price,Quantity,Region,Product,Date,Order_ID\n,5,1,east,oil,20250101,A"
    )
    (input_dir / "c.csv").write_text("Order_ID,Date,Product,Region,Quantity\n")
    cleaned = clean_sales_files(spark, str(input_dir), f"{tmp_path}/out")
    assert cleaned.row_count == 5
    assert collect_sorted(
        cleaned.rows.filter("order_id = 'A'"), "file_id", "record_no", "total"
    ) == [
        (f"file:{input_dir}/a.csv", 2, 20),
        (f"file:{input_dir}/b.csv", 1, 5),
    ]
    assert collect_sorted(cleaned.refused) == [
        (f"file:{input_dir}/c.csv", "missing_columns", "Price,Total")
    ]


def test_transaction_csv_is_cleaned_into_typed_table(spark, tmp_path):
    lines = [
        ",".join(TRANSACTION_COLUMNS),
        "T,someday,A,Ann,Land,Desk,web,card,XXX,1,1,0,0,0,1",
        ",05/12/2026,A,   ,  Land  ,DESK,web,card,XXX,10,3,1.5,2,0.25,FREE",
        "T,2026-01-01 10:00:00,A,Ann,Land,Desk,web,card,XXX,1,1,0,0,0,1",
        "T,2026-01-01 10:00:00,B,Ann,Land,Desk,web,card,XXX,?,1,0,0,0,#N/A",
    ]
    (tmp_path / "feed.csv").write_text("\r\n".join(lines))
    cleaned = clean_transaction_feed(spark, f"{tmp_path}/feed.csv", f"{tmp_path}/typed")
    assert cleaned.row_count == 2
    assert collect_sorted(
        cleaned.rows, "order_id", "transaction_timestamp", "revenue", "revenue_source"
    ) == [
        ("A", datetime(2026, 12, 5), Decimal("30.75"), "rebuilt"),
        ("B", datetime(2026, 1, 1, 10), None, "lost"),
    ]


def test_freeform_dates_load_the_same_as_iso_dates(spark, small_dir, tmp_path):
    freeform_df = spark.read.parquet(f"{small_dir}/freeform_sales.parquet")
    parsed_df = with_freeform_day(
        parse_date_windowed(freeform_df, "order_date", "fixed"), "order_date"
    )
    assert parsed_df.filter("fixed IS NOT NULL AND NOT fixed <=> order_date").isEmpty()
    assert parsed_df.filter("order_date IS NULL").count() < 0.1 * freeform_df.count()

    iso_df = parsed_df.selectExpr(
        "* EXCEPT (order_date)", "string(order_date) order_date", "1 export_id"
    )
    iso_df.write.parquet(f"{tmp_path}/raw_sales.parquet")
    (tmp_path / "sales_data.parquet").symlink_to(f"{small_dir}/sales_data.parquet")
    loaded_df = loading.freeform_sales_to_table(spark, small_dir)
    assert_matches_sql(loaded_df, loading_sql.CLEANED_AND_LOADED, str(tmp_path))
