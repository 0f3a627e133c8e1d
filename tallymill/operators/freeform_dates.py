"""Parse free-form dates such as ``Mon 9th June 2025, 3:30 pm WAT``, ``Q2 2025`` or ``yesterday``.

The time and time zone are extracted first. The remaining text is normalized to a format supported
by :mod:`tallymill.operators.dates`, so day/month ambiguity is resolved as in cleaning, or with
``day_first`` as in loading. Text that is already in a supported format keeps its date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_sub,
    expr,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    rlike,
    split,
    to_date,
    trim,
    trunc,
    when,
    year,
)

from tallymill.functions.quoting import literal, literal_map
from tallymill.functions.text import clean_text
from tallymill.operators.dates import (
    EXPECTED_YEARS,
    MONTH_NAMES,
    parse_date_dayfirst,
    parse_date_windowed,
)
from tallymill.operators.rows import with_pushdown_barrier
from tallymill.schemas import RECEIVED_AT

# UTC offsets in minutes for time zone abbreviations that have one common meaning.
ZONE_OFFSETS = {
    "z": 0,
    "utc": 0,
    "gmt": 0,
    "wat": 60,
    "cet": 60,
    "cest": 120,
    "cat": 120,
    "sast": 120,
    "eat": 180,
    "edt": -240,
    "est": -300,
    "pdt": -420,
    "pst": -480,
}

# Relative date keywords, mapped to the number of days before the anchor date.
RELATIVE_DAYS = {"tomorrow": -1, "today": 0, "yesterday": 1}

# Epoch for spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"

# Maximum absolute UTC offset of any time zone.
_MAX_OFFSET_MINUTES = 14 * 60

_MONTH_ABBR_PATTERN = "(" + "|".join(name[:3] for name in MONTH_NAMES) + ")"
_MONTH_NAME_PATTERN = rf"\b(?=(?:sept|{'|'.join(MONTH_NAMES)})\b)([a-z]{{3}})[a-z]*"
_WEEKDAY_PATTERN = r"(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?"
_STOPWORD_PATTERN = rf"(?<=\d)(?:st|nd|rd|th)\b|\b(?:{_WEEKDAY_PATTERN}|the|of|on|at)\b"
_TOKEN_BOUNDARY_PATTERN = r"[\h\v,./'()-]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)"
_NUMERIC_DATE_PATTERN = r"^(?:\d+([-/.])\d+\1\d+|\d{8})\z"

# Capture groups: hour, minute, second, a or p, zone name, offset sign, offset hours, offset minutes.
_TIME_PATTERN = (
    r"(?:(?<=\d)t|(?<![\d:+]))(\d\d?)(?=:\d| ?[ap]\.?m\b)"
    r"(?::(\d\d?)(?::(\d\d?(?:\.\d+)?))?)?(?!\d)(?: ?([ap])\.?m\b\.?)?"
    rf"(?: ?({'|'.join(ZONE_OFFSETS)})\b)?(?: ?([+-])(\d\d?)(?::?([0-5]\d))?(?![\d/.-]))?"
)
_TIME_FIELDS = (
    "hour",
    "minute",
    "second",
    "half",
    "zone",
    "sign",
    "zone_hours",
    "zone_minutes",
)

# Each rule is (token pattern, replacement in a supported format, precision). A question mark in
# the replacement is a placeholder for the anchor year.
_REWRITE_RULES = (
    (rf"(\d\d?) {_MONTH_ABBR_PATTERN} (\d{{4}})", "$1 $2 $3", "day"),
    (rf"{_MONTH_ABBR_PATTERN} (\d\d?) (\d{{4}})", "$2 $1 $3", "day"),
    (rf"(\d{{4}}) {_MONTH_ABBR_PATTERN} (\d\d?)", "$3 $2 $1", "day"),
    (
        rf"(?:(\d\d?) {_MONTH_ABBR_PATTERN}|{_MONTH_ABBR_PATTERN} (\d\d?)) (69|[7-9]\d)",
        "$1$4 $2$3 19$5",
        "day",
    ),
    (
        rf"(?:(\d\d?) {_MONTH_ABBR_PATTERN}|{_MONTH_ABBR_PATTERN} (\d\d?)) (\d\d)",
        "$1$4 $2$3 20$5",
        "day",
    ),
    (
        rf"(\d\d?) {_MONTH_ABBR_PATTERN}|{_MONTH_ABBR_PATTERN} (\d\d?)",
        "$1$4 $2$3 ?",
        "day",
    ),
    (r"(\d+) (\d\d?) (\d+)", "$1/$2/$3", "day"),
    (r"(\d{8})", "$1", "day"),
    (
        rf"{_MONTH_ABBR_PATTERN} (\d{{4}})|(\d{{4}}) {_MONTH_ABBR_PATTERN}",
        "1 $1$4 $2$3",
        "month",
    ),
    (r"(\d{4}) (\d\d?)|(\d\d?) (\d{4})", "$1$4-$2$3-1", "month"),
    (r"q [1-4] (\d{4})|(\d{4}) q [1-4]", "$1$2-1-1", "quarter"),
    (r"(\d{4}) w \d\d?|week \d\d? (\d{4})", "$1$2-1-4", "week"),
    (r"(\d{4})", "$1-1-1", "year"),
)


def parse_date_freeform(
    rows: DataFrame,
    column: str,
    anchor: str | None = None,
    expected_years: tuple[int, int] = EXPECTED_YEARS,
    day_first: bool = False,
) -> DataFrame:
    """Parse ``column`` and add ``parsed_at``, ``precision`` and ``utc_offset_minutes``.

    ``parsed_at`` is the local time as written; the offset is null if the text has no time zone.
    A partial date resolves to the start of its period. ``precision`` is ``year``, ``quarter``,
    ``month``, ``week``, ``day`` or ``time``. Five-digit numbers are spreadsheet serial dates.

    ``anchor`` names a date or timestamp column recording when the text was written. It is used to
    resolve ``yesterday``, ``3 days ago`` and ``last week``, and supplies the year for ``9 June``.
    All three output columns are null for unparseable text.
    """

    def parse_known_formats(
        df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        if day_first:
            return parse_date_dayfirst(df, input_col, output_col).withColumn(
                output_col, to_date(output_col)
            )
        return parse_date_windowed(df, input_col, output_col, expected_years)

    anchor_date = to_date(anchor) if anchor else lit(None).cast("date")
    df = with_pushdown_barrier(
        parse_known_formats(rows, column, "_as_given"), ["_as_given"]
    )
    normalized_text = regexp_replace(lower(clean_text(column)), r"[\h\v]+", " ")
    df = df.withColumns({"_typed": normalized_text, "_anchor": anchor_date})
    time_df = with_pushdown_barrier(_with_time_fields(df), ["_typed"])
    parsed_df = parse_known_formats(
        _with_normalized_format(time_df), "_layout", "_read"
    )
    resolved_df = with_pushdown_barrier(_with_resolved_date(parsed_df), ["_day"])
    timestamp_sql = "cast(_day AS timestamp_ntz) + if(_clock IS NULL, INTERVAL '0' SECOND, _time_of_day)"
    valid_timestamp_sql = (
        f"if(abs(_offset) > {_MAX_OFFSET_MINUTES}, NULL, {timestamp_sql})"
    )
    return resolved_df.withColumn("parsed_at", expr(valid_timestamp_sql)).select(
        *rows.columns,
        "parsed_at",
        expr(
            "if(parsed_at IS NULL, NULL, nvl2(_clock, 'time', _precision)) AS precision"
        ),
        expr("if(parsed_at IS NULL, NULL, _offset) AS utc_offset_minutes"),
    )


def with_freeform_day(
    rows: DataFrame,
    column: str,
    expected_years: tuple[int, int] = EXPECTED_YEARS,
    day_first: bool = False,
) -> DataFrame:
    """Replace ``column`` with the date parsed from it by :func:`parse_date_freeform`.

    Relative dates are resolved against ``received_at`` and become null if it is missing.
    """
    received_at = col(RECEIVED_AT) if RECEIVED_AT in rows.columns else lit(None)
    anchored_df = rows.withColumn("_written_on", received_at.try_cast("date"))
    parsed_df = parse_date_freeform(
        anchored_df, column, "_written_on", expected_years, day_first
    )
    result_df = parsed_df.withColumn(column, to_date("parsed_at")).select(*rows.columns)
    return with_pushdown_barrier(result_df, [column])


def _with_time_fields(df: DataFrame) -> DataFrame:
    """Strip the time from ``_typed`` and add ``_clock``, ``_time_of_day`` and ``_offset``."""
    normalized_text = expr(
        "replace(replace(_typed, 'noon', '12:00'), 'midnight', '0:00')"
    )
    may_contain_time = rlike("_typed", lit(r":|[ap]\.?m"))
    time_match = when(may_contain_time, regexp_substr("_typed", lit(_TIME_PATTERN)))
    group_refs = ";".join(f"${index}" for index in range(1, len(_TIME_FIELDS) + 1))
    field_sql = {
        name: f"nullif(_clock[{index}], '')" for index, name in enumerate(_TIME_FIELDS)
    }

    def cast_field(name: str, dtype: str = "int") -> str:
        return f"coalesce(cast({field_sql[name]} AS {dtype}), 0)"

    hour = cast_field("hour")
    minute = cast_field("minute")
    second = cast_field("second", "decimal(9,6)")
    am_pm = field_sql["half"]
    time_of_day = f"""
        if({hour} <= nvl2({am_pm}, 12, 23) AND {minute} < 60 AND {second} < 60,
           make_dt_interval(
               0, nvl2({am_pm}, {hour} % 12 + if({am_pm} = 'p', 12, 0), {hour}), {minute}, {second}),
           NULL)"""
    explicit_offset = f"""CASE {field_sql["sign"]} WHEN '+' THEN 1 WHEN '-' THEN -1 END
                * ({cast_field("zone_hours")} * 60 + {cast_field("zone_minutes")})"""
    named_zone_offset = f"{literal_map(ZONE_OFFSETS)}[{field_sql['zone']}]"
    return (
        df.withColumn("_typed", normalized_text)
        .withColumn("_found", time_match)
        .withColumn(
            "_clock",
            split(regexp_replace("_found", f"^t?{_TIME_PATTERN}", group_refs), ";"),
        )
        .withColumns(
            {
                "_typed": expr(
                    "nvl2(_found, trim(replace(_typed, _found, ' ')), _typed)"
                ),
                "_time_of_day": expr(time_of_day),
                "_offset": expr(f"coalesce({explicit_offset}, {named_zone_offset})"),
            }
        )
    )


def _with_normalized_format(df: DataFrame) -> DataFrame:
    """Add ``_layout``, ``_precision`` and the tokenized ``_words`` (null for numeric dates)."""
    tokens = regexp_replace(
        regexp_replace("_typed", _STOPWORD_PATTERN, " "), _TOKEN_BOUNDARY_PATTERN, " "
    )
    tokens = trim(
        regexp_replace(regexp_replace(tokens, _MONTH_NAME_PATTERN, "$1"), " +", " ")
    )
    branches = " ".join(_rewrite_branch(*rule) for rule in _REWRITE_RULES)
    anchor_year = "coalesce(cast(year(_anchor) AS string), '?')"
    rewrite_expr = expr(
        f"CASE WHEN _words IS NULL THEN array(_typed, 'day') {branches} END"
    )
    tokenized_df = df.withColumn(
        "_words", when(~rlike("_typed", lit(_NUMERIC_DATE_PATTERN)), tokens)
    )
    return with_pushdown_barrier(
        tokenized_df.withColumn("_rewrite", rewrite_expr), ["_rewrite"]
    ).selectExpr(
        "*",
        f"replace(_rewrite[0], '?', {anchor_year}) AS _layout",
        "_rewrite[1] AS _precision",
    )


def _rewrite_branch(pattern: str, replacement: str, precision: str) -> str:
    full_match_pattern = literal(f"^(?:{pattern})$")
    rewrite_sql = f"regexp_replace(_words, {full_match_pattern}, '{replacement}')"
    return f"WHEN _words RLIKE {full_match_pattern} THEN array({rewrite_sql}, '{precision}')"


def _with_resolved_date(parsed_df: DataFrame) -> DataFrame:
    """Add ``_day``, resolved from an absolute, spreadsheet serial or relative date."""

    def extract_int(pattern: str) -> Column:
        return regexp_substr("_words", lit(pattern)).cast("int")

    quarter_start = add_months("_read", 3 * (extract_int(r"(?<=q )\d") - 1))
    week_start = date_add(
        trunc("_read", "week"), 7 * (extract_int(r"(?<=[wk] )\d+") - 1)
    )
    is_valid_iso_week = year(date_add(week_start, 3)) == year("_read")
    absolute_date = (
        when(col("_precision") == "quarter", quarter_start)
        .when(col("_precision") == "week", when(is_valid_iso_week, week_start))
        .otherwise(col("_read"))
    )
    serial_date = date_add(lit(SERIAL_EPOCH), extract_int(r"^\d{5}$"))
    days_back = coalesce(
        expr(f"{literal_map(RELATIVE_DAYS)}[_words]"),
        extract_int(r"^\d{1,4}(?= days? ago$)"),
        7 * extract_int(r"^\d{1,3}(?= weeks? ago$)"),
    )
    period = regexp_substr(
        "_words", lit(r"(?<=^(?:this|last) )(?:week|month|quarter|year)$")
    )
    period_start_sql = """if(startswith(_words, 'last'),
                        trunc(trunc(_anchor, _period) - 1, _period),
                        trunc(_anchor, _period))"""
    relative_date = coalesce(date_sub("_anchor", days_back), expr(period_start_sql))
    resolved_date = coalesce("_as_given", absolute_date, serial_date, relative_date)
    precision = coalesce("_precision", "_period", lit("day"))
    return parsed_df.withColumn("_period", period).withColumns(
        {"_day": resolved_date, "_precision": precision}
    )
