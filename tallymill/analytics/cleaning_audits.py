"""Audits of the raw sales data that cleaning drops, repairs or overrides."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
)

from tallymill.functions.money import money_sum_or_zero, round_to_cents, unrounded_pct
from tallymill.functions.numbers import parse_price
from tallymill.functions.periods import calendar_months_between, reporting_month
from tallymill.functions.quoting import literal
from tallymill.functions.text import clean_text
from tallymill.operators.dates import parse_date_dayfirst, parse_date_windowed
from tallymill.operators.joins import lookup_join
from tallymill.operators.rows import with_pushdown_barrier
from tallymill.operators.sales_cleaning import (
    CLEANED_TYPES,
    DEFAULT_RULES,
    REQUIRED_VALUES,
    CleaningRules,
    clean_sales,
    get_first_per_order,
    invalid_reason,
    parse_sales,
    get_valid_sales,
)
from tallymill.schemas import SALES_COLUMNS, SALES_VALUE_COLUMNS
from tallymill.workspace import materialize

_PLAIN_NUMBER_PATTERN = literal(r"^\d+(?:\.\d+)?\z")


class ValidationSplit(NamedTuple):
    """Rows with ``row_id``, normalized ``order_id``, ``reason`` and raw values in ``given``."""

    valid: DataFrame
    invalid: DataFrame

    @property
    def invalid_rows(self) -> DataFrame:
        """The invalid rows in their raw form."""
        return self.invalid.select("row_id", "given.*")


def split_by_validity(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> ValidationSplit:
    """Parse the input once and split it into valid and invalid rows."""
    parsed = parse_sales(_with_raw_values(raw), rules)
    validated = parsed.select(
        "row_id", "order_id", invalid_reason().alias("reason"), "given"
    )
    validated = materialize(validated, "judged")
    return ValidationSplit(
        validated.filter("reason IS NULL"), validated.filter("reason IS NOT NULL")
    )


def rejected_sales_rows(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return every row that cleaning drops, with its ``reason`` and raw values.

    Valid rows after the first for an order are marked as a ``duplicate`` of ``kept_row_id``.
    """
    valid, invalid = split_by_validity(raw, rules)
    duplicates = lookup_join(valid, _find_duplicate_orders(valid), ["order_id"]).filter(
        "row_id > kept_row_id"
    )
    return (
        duplicates.withColumn("reason", lit("duplicate"))
        .unionByName(invalid, allowMissingColumns=True)
        .select("row_id", "reason", "kept_row_id", "given.*")
    )


def row_count_audit(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count rows dropped at each stage and rows remaining, cleaning each export independently."""
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in REQUIRED_VALUES)
    stage = f"""CASE WHEN order_id IS NULL THEN 'blank_key'
                     WHEN {is_incomplete} THEN 'incomplete'
                     WHEN quantity <= 0 OR price <= 0 THEN 'not_positive'
                     ELSE 'valid' END"""

    def stage_count_sql(name: str) -> str:
        return f"sum(if(stage = '{name}', count, 0))"

    return (
        parse_sales(raw, rules)
        .withColumn("stage", expr(stage))
        .groupBy("export_id", "stage", expr("if(stage = 'valid', order_id, NULL)"))
        .count()
        .groupBy("export_id")
        .agg(
            F.sum("count").alias("rows_read"),
            *(
                expr(f"{stage_count_sql(n)} AS {n}")
                for n in ("blank_key", "incomplete", "not_positive")
            ),
            expr(
                f"{stage_count_sql('valid')} - count_if(stage = 'valid') AS duplicates"
            ),
            expr("count_if(stage = 'valid') AS cleaned"),
        )
    )


def duplicate_order_conflicts(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Report conflicting versions and dropped totals for each order with multiple valid rows."""
    valid = get_valid_sales(raw, rules).select("row_id", "export_id", *SALES_COLUMNS)
    valid = materialize(valid, "valid")
    return (
        lookup_join(valid, _find_duplicate_orders(valid), ["order_id"])
        .groupBy("order_id")
        .agg(
            count("*").alias("valid_rows"),
            count_distinct(*SALES_VALUE_COLUMNS).alias("versions"),
            count_distinct("export_id").alias("exports"),
            min_by("total", "row_id").alias("kept_total"),
            max_by("total", "row_id").alias("last_total"),
            expr("sum(if(row_id > kept_row_id, total, 0)) AS dropped_total"),
        )
    )


def cleaning_revenue_gain(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compare monthly order counts and revenue for already clean and repaired orders."""
    is_clean = " AND ".join(
        [
            *(f"given.{name} = {name}" for name in ("order_id", "product", "region")),
            "given.order_date = cast(order_date AS string)",
            *(
                f"given.{name} RLIKE {_PLAIN_NUMBER_PATTERN}"
                for name in ("quantity", "price")
            ),
        ]
    )
    valid = get_valid_sales(_with_raw_values(raw), rules).withColumn(
        "neat", expr(is_clean)
    )
    return (
        get_first_per_order(valid, ["order_date", "total", "neat"])
        .groupBy(reporting_month("order_date"))
        .agg(
            expr("count_if(neat) AS neat_orders"),
            expr("count_if(NOT neat) AS repaired_orders"),
            expr("sum(if(neat, total, 0)) AS neat_revenue"),
            expr("sum(if(neat, 0, total)) AS repaired_revenue"),
        )
        .withColumn(
            "gain_pct", unrounded_pct(col("repaired_revenue"), col("neat_revenue"))
        )
    )


def total_mismatch_audit(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned orders whose stated total is unparseable or off by at least a cent."""
    stated_total = round_to_cents(parse_price("stated_total", rules.currency_signs))
    difference = round_to_cents(col("computed_total") - col("stated_total"))
    valid = get_valid_sales(raw.withColumn("stated_total", col("total")), rules)
    totals = valid.withColumns(
        {"stated_total": stated_total, "computed_total": col("total")}
    )
    return (
        get_first_per_order(totals, ["stated_total", "computed_total"])
        .filter("stated_total IS DISTINCT FROM computed_total")
        .withColumn("difference", difference)
    )


def late_arrival_report(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Break down monthly revenue by arrival delay in months, with the cumulative percentage."""
    months_late = calendar_months_between("order_date", "received_at").alias(
        "months_late"
    )
    arrivals = (
        get_first_per_order(
            get_valid_sales(raw, rules), ["order_date", "total", "received_at"]
        )
        .groupBy(reporting_month("order_date"), months_late)
        .agg(count("*").alias("order_count"), F.sum("total").alias("revenue"))
    )
    # Both windows sum in the same order, so each month's last row is exactly 100%.
    running_window = Window.partitionBy("reporting_month").orderBy("months_late")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    known_pct = unrounded_pct(
        F.sum("revenue").over(running_window), F.sum("revenue").over(total_window)
    )
    return arrivals.withColumn("known_pct", known_pct)


def reconcile_export_with_table(
    raw: DataFrame, sales: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize export-only, table-only, matching and mismatched orders by month."""
    cast_columns = ", ".join(
        f"{CLEANED_TYPES[name]}({name}) AS {name}" for name in SALES_VALUE_COLUMNS
    )
    stored = sales.selectExpr(
        "order_id", f"struct({cast_columns}) AS stored", "total AS exact_total"
    )
    exported = clean_sales(raw, rules).select(
        "order_id", struct(*SALES_VALUE_COLUMNS).alias("exported")
    )
    status = """CASE WHEN stored IS NULL THEN 'export_only'
                     WHEN exported IS NULL THEN 'table_only'
                     WHEN stored = exported THEN 'equal'
                     ELSE 'different' END AS status"""
    month = reporting_month(coalesce("stored.order_date", "exported.order_date"))
    return (
        exported.join(stored, "order_id", "full")
        .groupBy(month, expr(status))
        .agg(
            count("*").alias("order_count"),
            expr("coalesce(sum(exported.total), 0) AS export_revenue"),
            money_sum_or_zero("exact_total").alias("table_revenue"),
        )
    )


def ambiguous_date_audit(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find date strings the cleaner and loader parse differently, deduplicating before parsing."""
    date_counts = raw.groupBy(clean_text("order_date").alias("date_text")).agg(
        count("*").alias("row_count")
    )
    parsed = parse_date_windowed(
        date_counts, "date_text", "cleaner_date", rules.expected_years
    )
    parsed = parse_date_dayfirst(parsed, "date_text", "loader_date")
    parsed = parsed.withColumn("loader_date", to_date("loader_date"))
    month_differs = coalesce(
        calendar_months_between("cleaner_date", "loader_date") != 0, lit(False)
    )
    return (
        with_pushdown_barrier(parsed, ["cleaner_date", "loader_date"])
        .filter("cleaner_date IS DISTINCT FROM loader_date")
        .select("date_text", "cleaner_date", "loader_date", "row_count")
        .withColumn("moves_month", month_differs)
    )


def _with_raw_values(raw: DataFrame) -> DataFrame:
    return raw.withColumn("given", struct(*SALES_COLUMNS))


def _find_duplicate_orders(valid: DataFrame) -> DataFrame:
    """Return the ``kept_row_id`` of each order that has more than one valid row."""
    orders = valid.groupBy("order_id").agg(
        F.min("row_id").alias("kept_row_id"), count("*").alias("copies")
    )
    return orders.filter("copies > 1").drop("copies")
