"""Convert Excel workbooks with arbitrary columns to CSV."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.inputs import Source, sheets
from tallymill.sources.csv_files import INPUT_ORDER, read_written_csv, write_csv
from tallymill.sources.sheets import Sheets
from tallymill.workspace import materialized


@dataclass(frozen=True)
class ImportResult:
    """The output rows and the rejected workbooks with their rejection reasons."""

    rows: DataFrame
    refused: DataFrame


def import_workbooks(
    spark: SparkSession, source: Source, output_path: str, headers: Sequence[str] = ()
) -> ImportResult:
    """Write the first sheet of each workbook as CSV to ``output_path/rows``.

    If ``headers`` is given, the output has only those columns, with rows in input order.
    Otherwise, it has one row per cell. Rejected files are listed in ``output_path/refused``.
    """
    with materialized(sheets(spark, source).unpacked, "sheets") as unpacked_df:
        parsed = Sheets(unpacked_df)
        files = parsed.table(
            {f"cell_{index}": header for index, header in enumerate(headers)}
        )
        sorted_df = files.rows.orderBy(*INPUT_ORDER).drop(*INPUT_ORDER).toDF(*headers)
        outputs = {
            "rows": sorted_df if headers else parsed.cells,
            "refused": files.refused,
        }
        for name, df in outputs.items():
            write_csv(df, f"{output_path}/{name}")
    output_dfs = (
        read_written_csv(spark, f"{output_path}/{name}", df.schema)
        for name, df in outputs.items()
    )
    return ImportResult(*output_dfs)
