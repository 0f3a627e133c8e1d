"""Run a Spark SQL file against a stored table that it references by name."""

import logging
import re
from collections.abc import Iterator
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_json

from tallymill.errors import MissingInputError, StatementError
from tallymill.jobs.tables import CORRECTION_LINEAGE_COLUMNS, EXPORT_LINEAGE_COLUMNS
from tallymill.sources.csv_files import read_written_csv, write_csv
from tallymill.sources.stored_table import StoredTable

TABLE_NAME = "sales_data"
MONTHLY_REPORT_FILE = Path(__file__).with_name("monthly_revenue_report.sql")

# Matches a comment, string literal, quoted identifier, or single non-whitespace character.
_SQL_TOKEN_PATTERN = re.compile(
    r"""(?P<comment>--[^\n]*|/\*.*?\*/)|\b[rR]'[^']*'|(['"])(?:\\.|.)*?\2|`[^`]*`|\S""",
    re.DOTALL,
)

log = logging.getLogger(__name__)


def run_sql_file(
    table: StoredTable, sql_file: Path | str, output: str, name: str = TABLE_NAME
) -> list[DataFrame]:
    """Run the file's statements in order and return each query's result, read back from CSV.

    The n-th query's full result is written to ``output/result-n``, preserving row order. The
    table's current rows are exposed as ``name``, without the lineage columns. Execution stops at
    the first failure with a ``StatementError`` that identifies the statement.
    """
    try:
        sql = Path(sql_file).read_text(encoding="utf-8-sig")
    except FileNotFoundError as error:
        raise MissingInputError(f"no such file: {sql_file}") from error
    table.expose(
        name,
        [
            c
            for c in table.types
            if c not in CORRECTION_LINEAGE_COLUMNS + EXPORT_LINEAGE_COLUMNS
        ],
    )

    results = []
    for statement_no, (line_no, statement) in enumerate(_split_statements(sql), 1):
        try:
            if (result := table.spark.sql(statement)).columns:
                results.append(_write(result, f"{output}/result-{len(results) + 1}"))
        except (PySparkException, Py4JJavaError) as error:
            location = f"statement {statement_no} on line {line_no} of {sql_file}"
            raise StatementError(f"{location} failed: {error}") from error
    log.info("wrote %d results to %s", len(results), output)
    return results


def _split_statements(sql: str) -> Iterator[tuple[int, str]]:
    """Yield each statement's starting line number and text; ``spark.sql`` takes one at a time."""
    start = None
    for token in _SQL_TOKEN_PATTERN.finditer(f"{sql}\n;"):
        if token[0] == ";":
            if start is not None:
                yield sql.count("\n", 0, start) + 1, sql[start : token.start()]
            start = None
        elif start is None and not token["comment"]:
            start = token.start()


def _write(result: DataFrame, path: str) -> DataFrame:
    """Write a query result as CSV and read it back.

    CSV supports neither nested types nor duplicate column names, so nested values are serialized
    as JSON and duplicate names are suffixed with their position.
    """
    names = result.columns
    lower_names = [name.lower() for name in result.columns]
    result = result.toDF(
        *(
            f"{name}_{i + 1}" if lower_names[i] in lower_names[:i] else name
            for i, name in enumerate(names)
        )
    )

    def to_csv_column(index: int, name: str, dtype: str) -> Column:
        if "<" in dtype:
            return to_json(result[index]).alias(name)
        return result[index].cast("string") if dtype == "void" else result[index]

    csv_df = result.select(
        *(to_csv_column(i, *column) for i, column in enumerate(result.dtypes))
    )
    write_csv(csv_df, path)
    return read_written_csv(csv_df.sparkSession, path, csv_df.schema)
