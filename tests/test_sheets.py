"""Tests for reading workbooks with arbitrary columns as text. Malformed workbooks are synthetic."""

import pytest

from tallymill.errors import MalformedInputError, MissingColumnsError, MissingInputError
from tallymill.jobs.clean import clean_sales_export
from tallymill.jobs.import_sheets import import_workbooks
from tallymill.plans import files
from tests.support.frames import HEADER, frame, collect_sorted
from tests.support.xlsx import build_workbook

# Style 1 is a built-in date format, 2 a custom date format, and 3 a number format with a unit.
STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="d\\ mmm"/>
    <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
    <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def test_cell_text_matches_typed_reader(spark, small_dir):
    cells_df = files.import_any_workbook(spark, small_dir)
    typed_df = files.scan_excel(spark, small_dir)
    joined_df = cells_df.join(typed_df, ["workbook_id", "row_no"])
    for column in ("order_id", "transaction_timestamp", "quantity"):
        matched_df = joined_df.filter(
            f"heading = '{column}' AND cell_text = string({column})"
        )
        assert (
            matched_df.count() == typed_df.filter(f"{column} IS NOT NULL").count() > 0
        )


def test_directory_import_selects_columns_and_rejects_invalid_workbooks(
    spark, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "a.xlsx").write_bytes(
        build_workbook({2: {"k": "z", "v": 1}, 10: {"k": "y"}}, "vxk")
    )
    (input_dir / "b.xlsx").write_bytes(build_workbook({2: {"k": "w"}}, "k"))
    (input_dir / "c.xlsx").write_bytes(b"")
    result = import_workbooks(spark, str(input_dir), f"{tmp_path}/out", ["k", "v"])
    assert list(map(tuple, result.rows.collect())) == [("z", "1"), ("y", None)]
    assert [row[1:] for row in collect_sorted(result.refused)] == [
        ("missing_columns", "v"),
        ("unreadable", None),
    ]
    assert import_workbooks(spark, str(input_dir), f"{tmp_path}/out").rows.count() == 4
    expected_errors = {"b.xlsx": MissingColumnsError, "c.xlsx": MalformedInputError}
    for filename, error_type in (
        expected_errors | {"absent.xlsx": MissingInputError}
    ).items():
        with pytest.raises(error_type):
            clean_sales_export(spark, str(input_dir / filename), f"{tmp_path}/cleaned")


def test_clean_sales_export_returns_same_rows_for_excel_and_csv(spark, tmp_path):
    lines = ["007,25/11/13, rice,north,2,10.5,", "007,2025-01-01,yam,east,1,1,"]
    lines += ["NA,1/2/25,oil,west,1,1,"]
    columns = HEADER.split(",")
    rows = {
        row_number: dict(zip(columns, line.split(",")))
        for row_number, line in enumerate(lines, 2)
    }
    rows[2] |= {"Quantity": 2.0, "Price": 10.5}
    (tmp_path / "export.xlsx").write_bytes(build_workbook(rows, columns))
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]))
    excel_rows, csv_rows = (
        collect_sorted(
            clean_sales_export(
                spark, f"{tmp_path}/export.{extension}", f"{tmp_path}/{extension}"
            ).rows
        )
        for extension in ("xlsx", "csv")
    )
    assert excel_rows == csv_rows and len(csv_rows) == 1
