"""Rounding, sums and ratios for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide, try_mod

from tallymill.functions.quoting import identifier
from tallymill.schemas import MONEY_SUM_TYPE


def round_to_cents(amount: Column) -> Column:
    """Round a double to two decimal places: scale by 100, round half to even, scale back.

    This operates on the binary value, so 1.015 rounds to 1.01, whereas ``round`` and ``bround``
    use the decimal representation and return 1.02.
    """
    return rint(amount * 100) / 100


def to_money(column: str, digits: int = 14) -> Column:
    """Cast a double to ``decimal(digits,2)``, returning null on overflow.

    Rounding matches :func:`round_to_cents`.
    """
    cents = f"rint({identifier(column)} * 100)"
    return expr(f"""if(abs({cents}) < 1e{digits},
               cast(cast(bigint({cents}) AS decimal({digits},0)) * 0.01 AS decimal({digits},2)),
               NULL)""")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a decimal column, or null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a decimal column, treating nulls as zero."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM_TYPE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half away from zero to two places; return null on division by zero.

    Spark rounds a high-precision decimal quotient to six places, and double rounding can be off
    by a cent. Subtracting the remainder first makes the division exact.
    """
    scaled_numerator = numerator.cast(MONEY_SUM_TYPE) * 1000
    divisor = denominator.cast(MONEY_SUM_TYPE)
    quotient = try_divide(
        scaled_numerator - try_mod(scaled_numerator, divisor), divisor
    )
    return F.round(quotient / 1000, 2).cast(MONEY_SUM_TYPE)


def rounded_pct(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(part * 100, total)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, rounded like :func:`rounded_ratio`."""
    return rounded_pct(current - previous, previous)


def unrounded_pct(part: Column, total: Column) -> Column:
    """Return ``part`` as a double-precision percentage of ``total``; null if ``total`` is zero."""
    return try_divide(part.cast("double"), total.cast("double")) * 100


def revenue_from_components() -> Column:
    """Return a transaction's expected revenue, or null if any component is null."""
    return expr(
        "unit_price * quantity - discount_amount + tax_amount + shipping_amount"
    )
