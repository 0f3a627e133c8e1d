"""Inject reproducible data quality defects into typed transactions to test the cleaning jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    lower,
    lpad,
    monthname,
    substring_index,
    upper,
    when,
)

from tallymill.operators.sampling import DEFAULT_SEED, uniform_draw, with_sample_flags
from tallymill.schemas import TRANSACTION_COLUMNS


@dataclass(frozen=True)
class DefectSpec:
    """A defect that sets ``column`` to ``token`` in an exact fraction (``share``) of rows.

    Affected rows are marked in the ``flag`` column.
    """

    flag: str
    column: str
    token: str | None
    share: Fraction


# The standard defects. If two affect the same value, the later one takes precedence.
NULLED_IDS = DefectSpec("id_nulled", "transaction_id", None, Fraction("0.05"))
BLANKED_NAMES = DefectSpec(
    "name_blanked", "customer_full_name", "   ", Fraction("0.075")
)
MISSING_VALUES = (NULLED_IDS, BLANKED_NAMES)
BAD_NUMBERS = (
    DefectSpec("revenue_errored", "revenue", "#N/A", Fraction("0.04")),
    DefectSpec("revenue_free", "revenue", "FREE", Fraction("0.025")),
    DefectSpec("price_unknown", "unit_price", "?", Fraction("0.025")),
)

_ORDER_KEY = ("order_id",)


def corrupt_transactions(
    transactions: DataFrame,
    keys: Sequence[str] = _ORDER_KEY,
    seed: int = DEFAULT_SEED,
    out_of: int | None = None,
) -> DataFrame:
    """Apply all standard defects and cast the fifteen columns to string, keeping defect flags."""
    corrupted_df = inject_tokens(
        transactions, MISSING_VALUES + BAD_NUMBERS, keys, seed, out_of
    )
    noisy_df = inject_format_noise(corrupted_df, keys, seed)
    return noisy_df.withColumns(
        {name: col(name).cast("string") for name in TRANSACTION_COLUMNS}
    )


def inject_tokens(
    rows: DataFrame,
    defects: Sequence[DefectSpec],
    keys: Sequence[str] = _ORDER_KEY,
    seed: int = DEFAULT_SEED,
    out_of: int | None = None,
) -> DataFrame:
    """Apply ``defects`` in order, casting the affected columns to string.

    ``keys`` identify a row and must not be corrupted. If ``out_of`` is given, sampling fractions
    are relative to that row count.
    """
    sample_fractions = {defect.flag: defect.share for defect in defects}
    column_exprs = {
        defect.column: col(defect.column).cast("string") for defect in defects
    }
    for defect in defects:
        token_expr = when(col(defect.flag), lit(defect.token))
        column_exprs[defect.column] = token_expr.otherwise(column_exprs[defect.column])
    return with_sample_flags(rows, keys, sample_fractions, seed, out_of).withColumns(
        column_exprs
    )


def inject_format_noise(
    transactions: DataFrame, keys: Sequence[str] = _ORDER_KEY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject day-first dates, inconsistent product casing and padded countries at default rates."""
    rows = inject_date_formats(transactions, "transaction_timestamp", keys, seed)
    rows = inject_case_noise(rows, "product_name", keys, seed)
    return inject_padding(rows, "customer_country", keys, seed)


def inject_date_formats(
    rows: DataFrame,
    column: str,
    keys: Sequence[str] = _ORDER_KEY,
    seed: int = DEFAULT_SEED,
    *,
    day_first_rate: float = 0.05,
    month_name_rate: float = 0.0,
    missing_rate: float = 0.0,
) -> DataFrame:
    """Format timestamps as ``yyyy-MM-dd HH:mm:ss``, using other formats in a random sample of rows.

    The alternatives are ``07/03/2025``, ``Mar 07 2025`` and ``N/A``. Strings are built from date
    parts because ``date_format`` would shift times that fall in the session time zone's DST gap.
    """
    random_value = uniform_draw(keys, f"{column} layout", seed)
    iso_string = substring_index(col(column).cast("string"), ".", 1)
    year = substring_index(iso_string, "-", 1)
    month = lpad(F.month(column), 2, "0")
    day = lpad(F.day(column), 2, "0")
    alternate_formats = (
        (day_first_rate, concat_ws("/", day, month, year)),
        (month_name_rate, concat_ws(" ", monthname(column), day, year)),
        (missing_rate, lit("N/A")),
    )
    noisy_col = when(isnull(column), None)
    cumulative_rate = 0.0
    for rate, formatted in alternate_formats:
        cumulative_rate += rate
        noisy_col = noisy_col.when(random_value < cumulative_rate, formatted)
    return rows.withColumn(column, noisy_col.otherwise(iso_string))


def inject_case_noise(
    rows: DataFrame,
    column: str,
    keys: Sequence[str] = _ORDER_KEY,
    seed: int = DEFAULT_SEED,
    *,
    lower_rate: float = 0.10,
    upper_rate: float = 0.09,
) -> DataFrame:
    """Convert ``column`` to lowercase or uppercase in a random sample of rows."""
    random_value = uniform_draw(keys, f"{column} case", seed)
    noisy_col = (
        when(random_value < lower_rate, lower(column))
        .when(random_value < lower_rate + upper_rate, upper(column))
        .otherwise(col(column))
    )
    return rows.withColumn(column, noisy_col)


def inject_padding(
    rows: DataFrame,
    column: str,
    keys: Sequence[str] = _ORDER_KEY,
    seed: int = DEFAULT_SEED,
    *,
    rate: float = 0.10,
    padding: str = "  ",
) -> DataFrame:
    """Add leading and trailing ``padding`` to ``column`` in a random sample of rows."""
    random_value = uniform_draw(keys, f"{column} padding", seed)
    padded = concat(lit(padding), column, lit(padding))
    return rows.withColumn(
        column, when(random_value < rate, padded).otherwise(col(column))
    )
