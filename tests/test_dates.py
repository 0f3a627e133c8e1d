"""Tests for parsing dates in mixed formats."""

import itertools
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tallymill.operators.dates import parse_date_dayfirst, parse_date_windowed
from tallymill.operators.freeform_dates import parse_date_freeform
from tallymill.plans import cleaning, cleaning_sql, loading, loading_sql
from tests.support.frames import cells
from tests.support.sql_check import assert_matches_sql

# Input string -> (date from the cleaning parser, timestamp from the loading parser).
DATE_CASES = {
    "25-06-09 00:00": ("2025-06-09", "2009-06-25"),
    "25/11/13": ("2025-11-13", "2013-11-25"),
    "11/12/25": ("2025-11-12", "2025-12-11"),
    "11.12.25": ("2025-12-11", "2025-12-11"),
    "13/11/25": ("2025-11-13", "2025-11-13"),
    "09-06-25": ("2025-09-06", "2025-06-09"),
    "10/11/12": ("2010-11-12", "2012-11-10"),
    "25/11/13 10:30": ("2013-11-25", "2013-11-25 10:30"),
    "05/12/2026": ("2026-05-12", "2026-12-05"),
    "17/06/2024": ("2024-06-17", "2024-06-17"),
    "1/2/69": ("1969-01-02", "1969-02-01"),
    " 2025-06-09\n": ("2025-06-09", "2025-06-09"),
    "20250609 7:5": ("2025-06-09", "2025-06-09 07:05"),
    "2025-03-09 02:30:00": ("2025-03-09", "2025-03-09 02:30"),
    "2025-06-09T07:05:03.25": ("2025-06-09", "2025-06-09 07:05:03.250"),
    "JUNE 9, 2025": ("2025-06-09", "2025-06-09"),
    "9-Jun-2025": ("2025-06-09", "2025-06-09"),
    "2024-02-29": ("2024-02-29", "2024-02-29"),
}
UNPARSEABLE_DATES = [
    "31/02/2025",
    "2025-02-29",
    "2262-01-01",
    "2025-06-09T10:00Z",
    "soon",
    "N/A",
    "",
    None,
]

# Input string -> (timestamp, precision, UTC offset in minutes), anchored to Wednesday 11 June 2025.
FREEFORM_DATE_CASES = {
    "Monday, the 9th of June 2025": ("2025-06-09", "day", None),
    "Mon 9th Sept. 2025 at 3:30 p.m. WAT": ("2025-09-09 15:30", "time", 60),
    "Mon Jun  9 14:25:52 UTC 2025": ("2025-06-09 14:25:52", "time", 0),
    "2025-06-09T10:30:15.5-05:30": ("2025-06-09 10:30:15.500", "time", -330),
    "2025-06-09T10:30Z": ("2025-06-09 10:30", "time", 0),
    "9 June 2025 10:30 GMT+1": ("2025-06-09 10:30", "time", 60),
    "12am 25/11/13": ("2025-11-13 00:00", "time", None),
    "June 9 2025, 12 PM": ("2025-06-09 12:00", "time", None),
    "noon yesterday": ("2025-06-10 12:00", "time", None),
    "2025 June 9": ("2025-06-09", "day", None),
    "09JUN2025": ("2025-06-09", "day", None),
    "9 Jun '97": ("1997-06-09", "day", None),
    "9-Jun-25": ("2025-06-09", "day", None),
    "June 9th": ("2025-06-09", "day", None),
    "2025 06 09": ("2025-06-09", "day", None),
    "11.12.25": ("2025-12-11", "day", None),
    "45817": ("2025-06-09", "day", None),
    "3 days ago": ("2025-06-08", "day", None),
    "2 weeks ago": ("2025-05-28", "day", None),
    "last week": ("2025-06-02", "week", None),
    "2025-W24": ("2025-06-09", "week", None),
    "this month": ("2025-06-01", "month", None),
    "August 2025": ("2025-08-01", "month", None),
    "06/2025": ("2025-06-01", "month", None),
    "2025-06": ("2025-06-01", "month", None),
    "Q3 2025": ("2025-07-01", "quarter", None),
    "2025": ("2025-01-01", "year", None),
}
UNPARSEABLE_FREEFORM_DATES = [
    *(
        "2025-08-14 25:10",
        "9 June 2025 13:00 pm",
        "31 June 2025",
        "2025-W54",
        "Q5 2025",
        "10:30",
    ),
    *("pending", "##", "Marchers 2025", "9" * 30, "2025-06-09 10:30:99", None),
]


def test_windowed_and_dayfirst_parsers_return_expected_values(spark):
    parsed_df = parse_date_windowed(
        cells(spark, [*DATE_CASES, *UNPARSEABLE_DATES]), "cell", "day"
    )
    actual = {
        text: tuple(rest)
        for text, *rest in parse_date_dayfirst(parsed_df, "cell", "at").collect()
    }
    assert actual == dict.fromkeys(UNPARSEABLE_DATES, (None, None)) | {
        text: (date.fromisoformat(iso_date), datetime.fromisoformat(iso_timestamp))
        for text, (iso_date, iso_timestamp) in DATE_CASES.items()
    }


def test_windowed_parser_uses_custom_expected_years(spark):
    parsed_df = parse_date_windowed(
        cells(spark, ["25/11/13"]), "cell", expected_years=(2012, 2014)
    )
    assert parsed_df.first().cell == date(2013, 11, 25)


def test_boundary_value_combinations_match_reference_sql(spark, tmp_path):
    boundary_values = [
        "0",
        "00",
        "2",
        "02",
        "12",
        "13",
        "25",
        "29",
        "30",
        "31",
        "69",
        "2024",
        "0025",
        "Feb",
    ]
    date_strings = [
        separator.join(fields) + time_suffix
        for fields in itertools.product(boundary_values, repeat=3)
        for separator in ("-", "/", ".", " ", "")
        for time_suffix in ("", " 9:05", " 23:59:59", "T10:30")
    ]
    table = pa.table({"row_id": range(len(date_strings)), "order_date": date_strings})
    for table_name in ("raw_sales", "staged_sales"):
        pq.write_table(table, tmp_path / f"{table_name}.parquet")
    windowed_df = parse_date_windowed(
        spark.read.parquet(f"{tmp_path}/raw_sales.parquet"), "order_date"
    )
    assert_matches_sql(windowed_df, cleaning_sql.PARSE_DATE_WINDOWED, tmp_path)
    dayfirst_df = loading.parse_date_dayfirst(spark, tmp_path)
    assert_matches_sql(dayfirst_df, loading_sql.PARSE_DATE_DAYFIRST, tmp_path)


def test_freeform_parser_returns_expected_values(spark):
    input_df = cells(
        spark, [*FREEFORM_DATE_CASES, *UNPARSEABLE_FREEFORM_DATES]
    ).withColumn("on", lit(date(2025, 6, 11)))
    parsed_df = parse_date_freeform(input_df, "cell", anchor="on").drop("on")
    assert {text: tuple(rest) for text, *rest in parsed_df.collect()} == {
        **dict.fromkeys(UNPARSEABLE_FREEFORM_DATES, (None, None, None)),
        **{
            text: (datetime.fromisoformat(iso_timestamp), *rest)
            for text, (iso_timestamp, *rest) in FREEFORM_DATE_CASES.items()
        },
    }


def test_freeform_parser_returns_null_for_relative_dates_without_anchor(spark):
    parsed_df = parse_date_freeform(
        cells(spark, ["yesterday", "9 June", "last week"]), "cell"
    )
    assert [row.parsed_at for row in parsed_df.collect()] == [None] * 3


def test_freeform_parser_matches_windowed_on_plain_dates_and_parses_more(
    spark, medium_dir
):
    joined_df = cleaning.parse_date_freeform(spark, medium_dir).join(
        cleaning.parse_date_windowed(spark, medium_dir), "row_id"
    )
    windowed_only_count, mismatch_count, freeform_only_count = joined_df.selectExpr(
        "count_if(order_date IS NOT NULL AND parsed_at IS NULL)",
        "count_if(precision = 'day' AND order_date != to_date(parsed_at))",
        "count_if(order_date IS NULL AND parsed_at IS NOT NULL)",
    ).first()
    assert (windowed_only_count, mismatch_count) == (0, 0)
    assert freeform_only_count > 0
