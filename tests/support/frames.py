"""Helpers for building small DataFrames from Python values and collecting their rows."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.schemas import SALES_COLUMNS

HEADER = "Order_ID,Date,Product,Region,Quantity,Price,Total"

VALID_SALE = dict(
    zip(SALES_COLUMNS, ("A", "2025-06-09", "Rice", "North", "2", "10.00", "20.00"))
)


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and the tuples in ``rows``."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def cells(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame with one row per text in the ``cell`` column.

    Repartitioning forces expressions to be evaluated in tasks rather than at planning time.
    """
    return frame(spark, "cell string", [(text,) for text in texts]).repartition(1)


def make_raw_sales_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw sales row per mapping, overriding valid defaults; ``row_id`` starts at 0."""
    id_columns = ["row_id", "batch_id", "export_id"]
    schema = ", ".join(
        [*(f"{n} bigint" for n in id_columns), *(f"{n} string" for n in SALES_COLUMNS)]
    )
    rows = [
        (
            {"row_id": index, "batch_id": 1, "export_id": 1} | VALID_SALE | override
        ).values()
        for index, override in enumerate(overrides)
    ]
    return frame(spark, schema, rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
