"""Parse date columns with mixed formats.

A single regex splits each string into three date fields and a time, and arithmetic resolves the
field order. Trying each format in turn would incur an exception for every failed attempt.

Supported formats are ``yyyy-M-d``, ``d-M-yyyy``, ``M-d-yyyy`` and the last two with a two-digit
year, each with hyphens, slashes or dots; ``yyyyMMdd``; and ``Mon d yyyy``, ``Mon d, yyyy``,
``d Mon yyyy`` and ``d-Mon-yyyy`` with a full or three-letter month. Any may end in ``H:m`` or
``H:m:s``, and ISO dates also accept a ``T`` separator and fractional seconds.
"""

import re

from pyspark.sql import DataFrame

from tallymill.functions.quoting import identifier, literal
from tallymill.functions.text import strip_whitespace_sql

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

# Inclusive year ranges: those expected in point-of-sale (POS) exports, and those considered valid.
EXPECTED_YEARS = (2025, 2026)
ACCEPTED_YEARS = (1678, 2261)

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 69

_MONTH = "(?i:" + "|".join((*MONTH_NAMES, *MONTH_ABBREVIATIONS)) + ")"
_HOUR_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]?\d"

# Each pattern captures numeric fields a, b and c, or a month name m instead of b. In unambiguous
# formats, a is the year and c is the day. The time is captured as t.
_DATE_PATTERNS = (
    r"(?<a0>\d\d?)(?<s0>[-/.])(?<b0>\d\d?)\k<s0>(?<c0>\d{4}|\d\d)",
    r"(?<a1>\d{4})(?<s1>[-/.])(?<b1>\d\d?)\k<s1>(?<c1>\d\d?)",
    r"(?<a2>\d{4})(?<b2>\d\d)(?<c2>\d\d)",
    rf"(?<c3>\d\d?)(?<s3>[- ])(?<m3>{_MONTH})\k<s3>(?<a3>\d{{4}})",
    rf"(?<m4>{_MONTH}) (?<c4>\d\d?),? (?<a4>\d{{4}})",
)
_TIME_PATTERN = rf" (?<t0>{_HOUR_MINUTE}(?::[0-5]?\d)?)"
_ISO_TIME_PATTERN = (
    rf"(?<=^\d{{4}}-\d\d-\d\d)[ T](?<t1>{_HOUR_MINUTE}(?::[0-5]?\d(?:\.\d{{1,6}})?)?)"
)
_DATETIME_OR_ANY_PATTERN = rf"(?s)^(?:(?:{'|'.join(_DATE_PATTERNS)})(?:|{_TIME_PATTERN}|{_ISO_TIME_PATTERN})\z|.*)"

# The fields extracted from each string. Numeric fields get a leading 0 so they are never empty.
_FIELD_DEFAULTS = {"m": "", "a": "0", "b": "0", "c": "0", "t": ""}

# Fast path: ISO strings guaranteed to be valid dates, which a cast parses several times faster.
_SIMPLE_ISO_PATTERN = (
    r"^20\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8]|(?<!02-)(?:29|30))"
    r"(?:| (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\z"
)

# Three two-digit fields, which POS systems may also write year-first.
_TWO_DIGIT_FIELDS_PATTERN = (
    r"^\d\d(?:-\d\d-\d\d(?: \d+:\d+)?|/\d\d/\d\d|\.\d\d\.\d\d)\z"
)


def parse_date_dayfirst(
    rows: DataFrame, column: str, output: str | None = None
) -> DataFrame:
    """Parse ``column`` as a day-first ``timestamp_ntz``, falling back to month-first if invalid.

    A leading four-digit year always means year, month, day. Unparseable strings become null. The
    result is written to ``output`` if given, and otherwise replaces ``column``.
    """
    month_sql = _resolve_month_sql(day_first="true")
    parts_df = _with_date_fields(rows, column).selectExpr(
        "*",
        f"if(_long_a, _a, {_year('c')}) AS _year",
        f"if(_long_a, _b, {month_sql}) AS _month",
        f"if(_long_a, _c, _a + _b - {month_sql}) AS _day",
    )
    normalized_sql = (
        f"concat({_valid_date_sql('_year', '_month', '_day')}, ' ', {_field_sql('t')})"
    )
    timestamp_sql = f"cast(if(_text IS NULL, {identifier(column)}, {normalized_sql}) AS timestamp_ntz)"
    return _with_result(parts_df, rows.columns, output or column, timestamp_sql)


def parse_date_windowed(
    rows: DataFrame,
    column: str,
    output: str | None = None,
    expected_years: tuple[int, int] = EXPECTED_YEARS,
) -> DataFrame:
    """Parse ``column`` as a date, preferring the interpretation within ``expected_years``.

    Dates with three two-digit fields are tried year-first, then year-last. Year-last dates default
    to month-first, except for ``NN.NN.NN``. If no candidate falls within the expected years, the
    first valid one is used: the range resolves ambiguity and does not filter dates.
    """
    has_two_digit_fields = (
        f"_c < 100 AND _text RLIKE {literal(_TWO_DIGIT_FIELDS_PATTERN)}"
    )
    is_short_dotted_date = "length(_text) = 8 AND substring(_text, 6, 1) = '.'"
    candidates_df = (
        _with_date_fields(rows, column)
        .selectExpr(
            "*",
            f"if(_long_a OR {has_two_digit_fields}, {_year('a')}, NULL) AS _first_year",
            f"if(_long_a, NULL, {_year('c')}) AS _last_year",
            f"{_resolve_month_sql(day_first=is_short_dotted_date)} AS _month",
        )
        .selectExpr(
            "*",
            f"{_valid_date_sql('_first_year', '_b', '_c')} AS _year_first",
            f"{_valid_date_sql('_last_year', '_month', '_a + _b - _month')} AS _year_last",
        )
    )

    def in_expected_years_sql(candidate_col: str) -> str:
        min_year, max_year = expected_years
        return f"{candidate_col} >= DATE'{min_year}-01-01' AND {candidate_col} <= DATE'{max_year}-12-31'"

    date_sql = f"""
        CASE WHEN _text IS NULL THEN cast({identifier(column)} AS date)
             WHEN {in_expected_years_sql("_year_first")} THEN _year_first
             WHEN {in_expected_years_sql("_year_last")} THEN _year_last
             ELSE coalesce(_year_first, _year_last) END"""
    return _with_result(candidates_df, rows.columns, output or column, date_sql)


def _with_date_fields(rows: DataFrame, column: str) -> DataFrame:
    """Add the trimmed ``_text``, its extracted ``_fields`` and integers ``_a``, ``_b`` and ``_c``.

    ``_long_a`` and ``_long_c`` flag four-digit fields. All added columns are null for fast-path ISO
    strings, and the integers are 0 for unrecognized formats.
    """
    groups = re.findall(r"\(\?<([a-z])\d>", _DATETIME_OR_ANY_PATTERN)
    replacement = ";".join(
        prefix
        + "".join(f"${index}" for index, group in enumerate(groups, 1) if group == name)
        for name, prefix in _FIELD_DEFAULTS.items()
    )
    text_sql = f"if({identifier(column)} RLIKE {literal(_SIMPLE_ISO_PATTERN)}, NULL, {strip_whitespace_sql(column)})"
    months_sql = literal(",".join(MONTH_ABBREVIATIONS))
    month_number_sql = (
        f"find_in_set(lower(substring({_field_sql('m')}, 1, 3)), {months_sql})"
    )
    return (
        rows.selectExpr("*", f"{text_sql} AS _text")
        .selectExpr(
            "*",
            f"regexp_replace(_text, {literal(_DATETIME_OR_ANY_PATTERN)}, '{replacement}') AS _fields",
        )
        .selectExpr(
            "*",
            f"int({_field_sql('a')}) AS _a",
            f"if(startswith(_fields, ';'), int({_field_sql('b')}), {month_number_sql}) AS _b",
            f"int({_field_sql('c')}) AS _c",
            f"octet_length({_field_sql('a')}) > 4 AS _long_a",
            f"octet_length({_field_sql('c')}) > 4 AS _long_c",
        )
    )


def _field_sql(field: str) -> str:
    position = list(_FIELD_DEFAULTS).index(field) + 1
    return f"substring_index(substring_index(_fields, ';', {position}), ';', -1)"


def _year(field: str) -> str:
    """Return SQL that converts field a or c to a four-digit year."""
    century_sql = f"if(_{field} >= {CENTURY_PIVOT}, 1900, 2000)"
    return f"if(_long_{field}, _{field}, _{field} + {century_sql})"


def _resolve_month_sql(day_first: str) -> str:
    """Return SQL that picks field a or b as the month. A value above 12 is always the day."""
    return f"if(_a > 12 OR (_b <= 12 AND {day_first}), _b, _a)"


def _valid_date_sql(year: str, month: str, day: str) -> str:
    min_year, max_year = ACCEPTED_YEARS
    return f"""
        if({year} >= {min_year} AND {year} <= {max_year} AND {month} >= 1 AND {month} <= 12,
           if({day} >= 1 AND ({day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))),
              make_date({year}, {month}, {day}),
              NULL),
           NULL)"""


def _with_result(
    rows: DataFrame, columns: list[str], output: str, value_sql: str
) -> DataFrame:
    """Select the original ``columns``, adding or replacing ``output`` with ``value_sql``."""
    select_exprs = {name: identifier(name) for name in columns}
    select_exprs[output] = f"{value_sql} AS {identifier(output)}"
    return rows.selectExpr(*select_exprs.values())
