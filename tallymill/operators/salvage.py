"""Repair rejected sales rows using their reported totals and manually labelled spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    lower,
    when,
)

from tallymill.functions.numbers import parse_price
from tallymill.functions.text import clean_text
from tallymill.operators.dedup import keep_first
from tallymill.operators.joins import lookup_join
from tallymill.operators.rows import with_pushdown_barrier, require_columns
from tallymill.operators.sales_cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    filter_valid_sales,
    parse_sales,
)
from tallymill.schemas import SALES_COLUMNS

# Maximum difference between total / price and the nearest integer when inferring a quantity.
QUANTITY_TOLERANCE = 0.001


def salvage_orders(
    rejected_df: DataFrame,
    cleaned_df: DataFrame,
    labels_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Recover the first repairable rejected row of each order missing from ``cleaned_df``.

    A missing price is inferred as total / quantity. A quantity with no digits is inferred as
    total / price, if that is a whole number. An unknown product is filled from ``labels_df`` when
    all labels for its spelling agree. The ``repaired`` column lists the repaired fields.
    """
    prepared_df = require_columns(rejected_df, ["row_id", *SALES_COLUMNS]).withColumns(
        {
            "spelling": lower(clean_text("product")),
            "quantity_given": coalesce(
                clean_text("quantity").rlike("[0-9]"), lit(False)
            ),
            "total": parse_price("total", rules.currency_signs),
        }
    )
    parsed_df = parse_sales(
        with_pushdown_barrier(prepared_df, ["spelling", "quantity_given", "total"]),
        rules,
    )
    implied_quantity = (
        "if(NOT quantity_given AND total > 0 AND price > 0, total / price, NULL)"
    )
    is_whole_number = (
        f"abs({implied_quantity} - rint({implied_quantity})) <= {QUANTITY_TOLERANCE}D"
    )
    repairs = {
        "product": col("labelled_product"),
        "quantity": expr(
            f"if({is_whole_number}, try_cast(rint({implied_quantity}) AS int), NULL)"
        ),
        "price": expr("if(total > 0 AND quantity > 0, total / quantity, NULL)"),
    }
    repaired_df = lookup_join(
        parsed_df, _get_unanimous_labels(labels_df, rules), ["spelling"], "left"
    ).withColumns(
        {
            "repaired": concat_ws(",", *(when(isnull(name), name) for name in repairs)),
            **{name: coalesce(name, repair) for name, repair in repairs.items()},
        }
    )
    valid_df = filter_valid_sales(repaired_df).select(
        "order_id", "row_id", *SALES_COLUMNS[1:], "repaired"
    )
    # Deduplicate first so that a point-of-sale terminal's default order ID cannot skew the join.
    return keep_first(valid_df, ["order_id"], ["row_id"]).join(
        cleaned_df, "order_id", "left_anti"
    )


def _get_unanimous_labels(labels_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the spellings whose non-null labels all name the same known product."""
    known_products = [rule.product for rule in rules.products]
    return (
        labels_df.groupBy(lower(clean_text("product")).alias("spelling"))
        .agg(
            F.min("true_product").alias("labelled_product"),
            F.max("true_product").alias("last"),
        )
        .filter(
            (col("labelled_product") == col("last")) & col("last").isin(known_products)
        )
        .drop("last")
    )
