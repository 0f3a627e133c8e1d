"""Whitespace trimming and null token handling for raw string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallymill.functions.quoting import identifier, literal, literal_list

# Placeholders that spreadsheets and export tools write for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode property White_Space.
WHITESPACE_CHARS = " \t\n\v\f\r\x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

# The ASCII file, group, record and unit separators are also trimmed from raw values.
PADDING_CHARS = WHITESPACE_CHARS + "\x1c\x1d\x1e\x1f"


def strip_whitespace(column: str, characters: str = PADDING_CHARS) -> Column:
    """Trim leading and trailing whitespace, preserving nulls."""
    return expr(strip_whitespace_sql(column, characters))


def nullify_null_tokens(column: str) -> Column:
    """Replace values that exactly match a null token with null."""
    return expr(f"if({is_null_token_sql(column)}, NULL, {identifier(column)})")


def clean_text(column: str) -> Column:
    """Trim whitespace and convert blank strings and null tokens to null.

    Tokens are matched before trimming, so ``' N/A '`` becomes the string ``'N/A'``.
    """
    col_sql = identifier(column)
    return expr(f"""CASE WHEN {is_null_token_sql(column)} THEN NULL
                 WHEN {_is_unpadded_sql(col_sql)} THEN {col_sql}
                 ELSE nullif(btrim({col_sql}, {literal(PADDING_CHARS)}), '') END""")


def is_null_token_sql(column: str) -> str:
    """Build a SQL predicate that checks for an exact null token match."""
    return f"{identifier(column)} IN ({literal_list(NULL_TOKENS)})"


def strip_whitespace_sql(column: str, characters: str = PADDING_CHARS) -> str:
    """Build the SQL expression for :func:`strip_whitespace`."""
    col_sql = identifier(column)
    return f"if({_is_unpadded_sql(col_sql)}, {col_sql}, btrim({col_sql}, {literal(characters)}))"


def _is_unpadded_sql(col_sql: str) -> str:
    """Build a SQL predicate that checks whether the first and last bytes are visible ASCII.

    Most values take this fast path, which costs a quarter as much as ``btrim``.
    """
    last_byte = f"substring(cast({col_sql} AS binary), -1)"
    return f"{col_sql} >= '!' AND {col_sql} <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
