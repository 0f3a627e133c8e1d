"""Numeric parsers for string columns: lenient for point-of-sale exports, strict for load files."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from tallymill.functions.quoting import identifier, literal
from tallymill.functions.text import PADDING_CHARS, is_null_token_sql

# Patterns for a number embedded in text and for a fully numeric string.
EMBEDDED_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"
STRICT_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Symbols that are ignored when they appear within a number.
THOUSANDS_SEPARATOR = ","
CURRENCY_SIGNS = ("₦",)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_price(column: str, currency_signs: Sequence[str] = CURRENCY_SIGNS) -> Column:
    """Extract the first number as a double: ``'₦1,200.50 each'`` parses to 1200.5."""
    return expr(
        _finite_or_null_sql(
            _first_number_sql(column, (THOUSANDS_SEPARATOR, *currency_signs))
        )
    )


def parse_quantity(column: str) -> Column:
    """Extract the first number and round it half to even if positive; otherwise return null."""
    col_sql = identifier(column)
    is_single_digit = (
        f"octet_length({col_sql}) = 1 AND {col_sql} >= '0' AND {col_sql} <= '9'"
    )
    number_sql = f"if({is_single_digit}, int({col_sql}), {_first_number_sql(column, (THOUSANDS_SEPARATOR,))})"
    return expr(f"if({number_sql} > 0, try_cast(rint({number_sql}) AS int), NULL)")


def parse_strict_number(column: str) -> Column:
    """Parse a fully numeric string as a double; values like ``'1,200'`` or ``'1d'`` become null."""
    col_sql = identifier(column)
    simple_pattern = literal(r"^\d{1,18}+\.?+\d{0,18}+\z")
    full_pattern = literal(rf"^{STRICT_NUMBER_PATTERN}\z")
    trimmed = f"btrim({col_sql}, {literal(PADDING_CHARS)})"
    return expr(
        f"""CASE WHEN {col_sql} RLIKE {simple_pattern} THEN double({col_sql})
                 WHEN {trimmed} RLIKE {full_pattern} THEN {_finite_or_null_sql(f"double({trimmed})")} END"""
    )


def finite_or_null(column: str) -> Column:
    """Cast a numeric column to double, replacing infinity and NaN with null."""
    number_sql = f"double({identifier(column)})"
    return expr(f"if(abs({number_sql}) < double('Infinity'), {number_sql}, NULL)")


def truncate_to_int(column: str) -> Column:
    """Truncate a double toward zero, returning null on 32-bit integer overflow."""
    col_sql = identifier(column)
    return expr(
        f"if({col_sql} > {INT_MIN - 1} AND {col_sql} < {INT_MAX + 1}, int({col_sql}), NULL)"
    )


def to_exact_int(column: str) -> Column:
    """Cast a double to a 32-bit integer, returning null if it is fractional or out of range."""
    col_sql = identifier(column)
    return when(expr(f"rint({col_sql}) = {col_sql}"), truncate_to_int(column))


def _finite_or_null_sql(number_sql: str) -> str:
    """Build SQL that replaces non-finite values with null.

    ``x % Infinity`` is ``x`` when finite and NaN otherwise. An explicit check would parse the
    value twice.
    """
    return f"nanvl({number_sql} % double('Infinity'), NULL)"


def _first_number_sql(column: str, ignored_symbols: Sequence[str]) -> str:
    """Build SQL that extracts the first number from a string, or null if there is none.

    Strings without a number match an appended NaN sentinel, which avoids a slow failing cast.
    """
    text_sql = f"if({is_null_token_sql(column)}, NULL, {identifier(column)})"
    for symbol in ignored_symbols:
        text_sql = f"replace({text_sql}, {literal(symbol)})"
    pattern = literal(rf"{EMBEDDED_NUMBER_PATTERN}|NaN\z")
    return (
        f"nanvl(double(regexp_extract(concat({text_sql}, 'NaN'), {pattern}, 0)), NULL)"
    )
