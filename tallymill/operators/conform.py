"""Validate and cast load file rows, and check each load against the target table's constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, to_date

from tallymill.functions.money import to_money
from tallymill.functions.numbers import (
    finite_or_null,
    parse_strict_number,
    truncate_to_int,
)
from tallymill.operators.dates import parse_date_dayfirst
from tallymill.operators.freeform_dates import with_freeform_day
from tallymill.operators.joins import lookup_join
from tallymill.operators.rows import (
    with_pushdown_barrier,
    drop_incomplete,
    normalize_cells,
)
from tallymill.schemas import SALES_COLUMNS, SALES_MAX_LENGTHS
from tallymill.workspace import materialize

_VALIDATION_COLUMNS = ("status", "long_text", "overflow")


def parse_load_rows(raw_df: DataFrame, freeform_dates: bool = False) -> DataFrame:
    """Parse ``order_date`` day-first and strictly parse the three numeric columns as doubles."""
    if freeform_dates:
        df = with_freeform_day(raw_df, "order_date", day_first=True)
    else:
        df = parse_date_dayfirst(raw_df, "order_date")
    numeric_cols = {
        name: parse_strict_number(name) for name in ("quantity", "price", "total")
    }
    return df.withColumns({**numeric_cols, "order_date": to_date("order_date")})


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return rows in which every field is present and parseable, ignoring table constraints."""
    return drop_incomplete(
        _normalize_text_columns(parse_load_rows(raw_df)), SALES_COLUMNS
    )


def validate_load_rows(raw_df: DataFrame, freeform_dates: bool = False) -> DataFrame:
    """Cast the seven string columns of a load file and add a validation ``status`` to each row.

    A row is ``'invalid'`` if a field is missing or unparseable, ``'unfit'`` if it exceeds a column
    limit (``long_text`` and ``overflow`` give the reason), and otherwise ``'ok'``. Signs, allowed
    values and consistency between total and price are not table constraints, so are not checked.
    """
    return _validate_parsed_rows(parse_load_rows(raw_df, freeform_dates))


def validate_cleaned_rows(cleaned_df: DataFrame) -> DataFrame:
    """Rate cleaned sales as if they had been written to a load file and read back."""
    numeric_cols = {
        name: finite_or_null(name) for name in ("quantity", "price", "total")
    }
    return _validate_parsed_rows(cleaned_df.withColumns(numeric_cols))


def conform_to_table(raw_df: DataFrame) -> DataFrame:
    """Add ``status`` and cast the seven sales columns, nulling them unless the row is ``'ok'``."""
    passthrough_cols = [name for name in raw_df.columns if name not in SALES_COLUMNS]
    value_exprs = [
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in SALES_COLUMNS
    ]
    return validate_load_rows(raw_df).selectExpr(
        *passthrough_cols, "status", *value_exprs
    )


def filter_loadable_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return validated_df.filter("status = 'ok'").drop(*_VALIDATION_COLUMNS)


def check_constraints(
    validated_df: DataFrame, load_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per load with its validation counts and an ``accepted`` flag.

    Without ``load_keys``, the whole input is one load. Invalid rows are dropped without failing the
    load. A load is ``accepted`` if at least one row remains and the remaining rows are within the
    column limits and have unique order IDs.
    """
    valid_order_id = F.expr("if(status = 'invalid', NULL, order_id) AS order_id")
    counts_by_order = validated_df.groupBy(*load_keys, valid_order_id).agg(
        count("*").alias("copies"),
        count_if("long_text").alias("long_text"),
        count_if("overflow").alias("overflow"),
    )
    count_exprs = {
        "rows_read": "sum(copies)",
        "invalid_rows": "sum(copies) FILTER (WHERE order_id IS NULL)",
        "repeated_keys": "count_if(order_id IS NOT NULL AND copies > 1)",
        "long_text_rows": "sum(long_text) FILTER (WHERE order_id IS NOT NULL)",
        "overflow_rows": "sum(overflow) FILTER (WHERE order_id IS NOT NULL)",
    }
    is_accepted = "rows_read > invalid_rows AND repeated_keys + long_text_rows + overflow_rows = 0"
    return (
        counts_by_order.groupBy(*load_keys)
        .agg(
            *(
                F.expr(f"coalesce({expr}, 0) AS {name}")
                for name, expr in count_exprs.items()
            )
        )
        .withColumn("accepted", F.expr(is_accepted))
    )


def get_accepted_corrections(corrections: DataFrame) -> DataFrame:
    """Return the typed, loadable rows of accepted batches, including their ``batch_id``."""
    validated_df = materialize(
        validate_load_rows(corrections.select("batch_id", *SALES_COLUMNS)), "rated"
    )
    accepted_batches = (
        check_constraints(validated_df, ["batch_id"])
        .filter("accepted")
        .select("batch_id")
    )
    return lookup_join(
        filter_loadable_rows(validated_df), accepted_batches, ["batch_id"]
    )


def _normalize_text_columns(df: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        normalize_cells(df, list(SALES_MAX_LENGTHS)), SALES_COLUMNS
    )


def _validate_parsed_rows(parsed_df: DataFrame) -> DataFrame:
    """Validate rows whose date is already parsed and whose three numeric columns are doubles."""
    has_null = " OR ".join(f"{name} IS NULL" for name in SALES_COLUMNS)
    exceeds_max_length = " OR ".join(
        f"length({name}) > {max_length}"
        for name, max_length in SALES_MAX_LENGTHS.items()
    )
    column_exprs = {
        "quantity": truncate_to_int("quantity"),
        "price": to_money("price", digits=12),
        "total": to_money("total", digits=14),
        "_invalid": F.expr(has_null),
        "long_text": F.expr(exceeds_max_length),
    }
    status_sql = """CASE WHEN _invalid THEN 'invalid'
                     WHEN long_text OR overflow THEN 'unfit' ELSE 'ok' END"""
    return (
        _normalize_text_columns(parsed_df)
        .withColumns(column_exprs)
        .withColumn(
            "overflow", F.expr("quantity IS NULL OR price IS NULL OR total IS NULL")
        )
        .withColumn("status", F.expr(status_sql))
        .drop("_invalid")
    )
