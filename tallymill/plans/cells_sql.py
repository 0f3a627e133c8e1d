"""DuckDB SQL builders for parsing raw values, used by the other ``_sql`` modules.

They share no code or algorithms with the Spark jobs: dates are parsed by trying each format, and
similarity is computed from its recursive definition.
"""

_NULL_TOKENS = """'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""
_WHITE_SPACE = r"\p{Z}\t-\r\x85"

_HOUR_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]?\d"
_TIME_PATTERN = rf"(?: ({_HOUR_MINUTE}(?::[0-5]?\d)?))?"

# Each entry is (format kind, regex, replacement that reorders groups to year|month|day|time).
_DATE_PATTERNS = [
    ("pair 1", rf"(\d\d)-(\d\d)-(\d\d)(?: ({_HOUR_MINUTE}))?", r"\1|\2|\3|\4"),
    ("pair 1", r"(\d\d)/(\d\d)/(\d\d)", r"\1|\2|\3|"),
    ("pair 2", r"(\d\d)/(\d\d)/(\d\d)", r"\3|\1|\2|"),
    ("pair 3", r"(\d\d)/(\d\d)/(\d\d)", r"\3|\2|\1|"),
    ("pair 1", r"(\d\d)\.(\d\d)\.(\d\d)", r"\1|\2|\3|"),
    ("pair 2", r"(\d\d)\.(\d\d)\.(\d\d)", r"\3|\2|\1|"),
    ("pair 3", r"(\d\d)\.(\d\d)\.(\d\d)", r"\3|\1|\2|"),
    ("year", rf"(\d{{4}})(\d\d)(\d\d){_TIME_PATTERN}", r"\1|\2|\3|\4"),
    (
        "year",
        rf"(\d{{4}})-(\d\d)-(\d\d)[ T]({_HOUR_MINUTE}(?::[0-5]?\d(?:\.\d{{1,6}})?)?)",
        r"\1|\2|\3|\4",
    ),
    *(
        date_format
        for sep in ("-", "/", r"\.")
        for date_format in (
            (
                "year",
                rf"(\d{{4}}){sep}(\d\d?){sep}(\d\d?){_TIME_PATTERN}",
                r"\1|\2|\3|\4",
            ),
            (
                "day",
                rf"(\d\d?){sep}(\d\d?){sep}(\d{{4}}|\d\d){_TIME_PATTERN}",
                r"\3|\2|\1|\4",
            ),
            (
                "month",
                rf"(\d\d?){sep}(\d\d?){sep}(\d{{4}}|\d\d){_TIME_PATTERN}",
                r"\3|\1|\2|\4",
            ),
        )
    ),
    ("text", rf"([A-Za-z]+) (\d\d?),? (\d{{4}}){_TIME_PATTERN}", r"\3|\1|\2|\4"),
    ("text", rf"(\d\d?) ([A-Za-z]+) (\d{{4}}){_TIME_PATTERN}", r"\3|\2|\1|\4"),
    ("text", rf"(\d\d?)-([A-Za-z]+)-(\d{{4}}){_TIME_PATTERN}", r"\3|\2|\1|\4"),
]


def strip(column: str, also: str = r"\x1c-\x1f") -> str:
    """Trim whitespace and the characters in ``also`` from both ends of the value."""
    padding = f"[{_WHITE_SPACE}{also}]+"
    return f"regexp_replace({column}, '^{padding}|{padding}$', '', 'g')"


def nullify_missing_tokens(column: str) -> str:
    """Replace missing-value tokens with null."""
    return f"(CASE WHEN {column} NOT IN ({_NULL_TOKENS}) THEN {column} END)"


def normalize_cell(column: str) -> str:
    """Trim the value, replacing blanks and missing-value tokens with null."""
    return f"nullif({strip(nullify_missing_tokens(column))}, '')"


def price(column: str) -> str:
    """Parse the first number in the value, ignoring commas and naira signs."""
    return _finite_or_null(
        _extract_first_number(f"replace({normalize_cell(column)}, '₦', '')")
    )


def quantity(column: str) -> str:
    """Round the first number in the value to an integer, or return null if it is not positive."""
    number = _extract_first_number(normalize_cell(column))
    return f"(CASE WHEN {number} > 0 THEN try_cast(round_even({number}, 0) AS INTEGER) END)"


def strict_number(column: str) -> str:
    """Parse the value as a double, or return null unless the entire value is numeric."""
    full_match = rf"regexp_extract({normalize_cell(column)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    return _finite_or_null(f"try_cast({full_match} AS DOUBLE)")


def round_to_cents(number: str) -> str:
    """Round a double to two decimal places using half-even rounding."""
    return f"(round_even(({number}) * 100, 0) / 100)"


def cast_to_money(number: str, precision: int = 14) -> str:
    """Cast a double to a decimal with scale 2, or null on overflow."""
    cents = f"try_cast(round_even({number} * 100, 0) AS BIGINT)"
    return f"try_cast({cents} * 0.01 AS DECIMAL({precision},2))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide using exact integer arithmetic, rounding half away from zero to two decimals."""
    dividend = f"CAST(({numerator}) * 100 AS HUGEINT)"
    divisor = f"nullif(CAST(({denominator}) * 100 AS HUGEINT), 0)"
    hundredths = f"(200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"(CAST(sign({dividend}) * sign({divisor}) * ({hundredths}) AS DECIMAL(35,0)) * 0.01)"


def growth(current: str, previous: str) -> str:
    """Compute the percentage change, rounded like :func:`ratio`."""
    return ratio(f"100 * ({current} - {previous})", previous)


def month(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def parsed_dates_cte(table: str, column: str, cte_name: str = "dates") -> str:
    """Build a CTE that parses each ``date_cell`` into ``dayfirst`` and ``windowed`` values."""
    matches = " UNION ALL ".join(
        f"""SELECT date_text, '{kind}' AS kind,
                   string_split(regexp_replace(date_text, '^{regex}$', '{replacement}'), '|') AS part
            FROM date_texts WHERE regexp_full_match(date_text, '{regex}')"""
        for kind, regex, replacement in _DATE_PATTERNS
    )

    def parsed_as(kind: str) -> str:
        return f"min(moment) FILTER (kind = '{kind}')"

    def coalesce_formats(*kinds: str) -> str:
        return f"coalesce({', '.join(map(parsed_as, kinds))})"

    return f"""{cte_name} AS (
        WITH date_texts AS (
            SELECT {column} AS date_cell, {normalize_cell(column)} AS date_text FROM {table} GROUP BY 1),
        month_names AS (
            SELECT n, lower(unnest([strftime(make_date(2000, n, 1), '%b'),
                                    strftime(make_date(2000, n, 1), '%B')])) AS month_name
            FROM range(1, 13) AS numbers(n)),
        parts AS ({matches}),
        moments AS (
            SELECT date_text, kind,
                   part[1]::INTEGER + CASE WHEN length(part[1]) = 4 THEN 0
                                           WHEN part[1] >= '69' THEN 1900 ELSE 2000 END AS y,
                   string_split(part[4], ':') AS clock,
                   try_cast(concat_ws('-', y, coalesce(n::VARCHAR, part[2]), part[3]) AS DATE)
                     + to_microseconds(CAST(1000000 * (
                         coalesce(try_cast(clock[1] AS BIGINT) * 3600 + clock[2]::BIGINT * 60, 0)
                         + coalesce(clock[3]::DECIMAL(8,6), 0)) AS BIGINT)) AS moment
            FROM parts LEFT JOIN month_names ON lower(part[2]) = month_name),
        candidates AS (
            SELECT date_text, {coalesce_formats("year", "day", "month", "text")} AS dayfirst,
                   list_filter([{parsed_as("pair 1")}, {parsed_as("pair 2")}, {parsed_as("pair 3")},
                                {coalesce_formats("year", "month", "day", "text")}, dayfirst],
                               lambda m: m IS NOT NULL) AS readings
            FROM moments WHERE y BETWEEN 1678 AND 2261 GROUP BY date_text)
        SELECT date_cell, date_text, dayfirst,
               coalesce(list_filter(readings, lambda m: year(m) IN (2025, 2026))[1],
                        readings[1])::DATE AS windowed
        FROM candidates JOIN date_texts USING (date_text))"""


def fuzzy_match_query(texts_query: str, names_query: str) -> str:
    """Build a query returning the best ``name`` and ``similarity`` for each matched ``text``."""
    return f"""
        WITH RECURSIVE gaps(text, name, a, b, matched) AS (
            SELECT text, name, name, text, 0::BIGINT
            FROM ({texts_query}) AS texts(text) JOIN ({names_query}) AS names(name)
              ON 8 * least(length(text), length(name)) >= 3 * (length(text) + length(name))
            UNION ALL
            SELECT text, name,
                   unnest([left(a, instr(a, piece) - 1),
                           substr(a, instr(a, piece) + length(piece))]),
                   unnest([left(b, instr(b, piece) - 1),
                           substr(b, instr(b, piece) + length(piece))]),
                   unnest([length(piece), 0])
            FROM (SELECT *, flatten([[substr(a, i, k) FOR i IN range(1, length(a) - k + 2)
                                      IF contains(b, substr(a, i, k))]
                                     FOR k IN range(length(a), 0, -1)])[1] AS piece
                  FROM gaps)
            WHERE piece IS NOT NULL)
        SELECT text, name, 2 * sum(matched) / (length(text) + length(name)) AS similarity
        FROM gaps GROUP BY text, name HAVING similarity >= 0.75
        QUALIFY row_number() OVER (PARTITION BY text ORDER BY similarity DESC, name DESC) = 1"""


def product_matching_ctes(table: str) -> str:
    """Build the ``ruled``, ``fuzzy`` and ``products`` CTEs.

    ``products`` maps each raw value to its standardized product name.
    """
    unmatched_query = "SELECT DISTINCT compact FROM ruled WHERE by_rule IS NULL"
    names_query = "SELECT unnest(['rice', 'beans', 'garri', 'yam', 'oil'])"
    return f"""ruled AS (
        SELECT product AS cell, count(*) AS row_count, lower({normalize_cell("product")}) AS lowered,
               regexp_replace(lowered, '[^a-z0-9]', '', 'g') AS compact,
               CASE WHEN regexp_matches(lowered, 'palm|veg')
                      OR regexp_matches(compact, 'oil|oyl') THEN 'Oil'
                    WHEN regexp_matches(compact, 'rice|^rce$|^rcie$') THEN 'Rice'
                    WHEN regexp_matches(compact, 'bean|^bens$|^beens$') THEN 'Beans'
                    WHEN contains(compact, 'gar') THEN 'Garri'
                    WHEN contains(compact, 'yam') THEN 'Yam' END AS by_rule
        FROM {table} GROUP BY product),
    fuzzy AS (
        SELECT text, upper(name[1]) || name[2:] AS name, similarity
        FROM ({fuzzy_match_query(unmatched_query, names_query)})),
    products AS (
        SELECT cell, coalesce(by_rule, name) AS standard,
               CASE WHEN by_rule IS NOT NULL THEN 'rule'
                    WHEN name IS NOT NULL THEN 'fuzzy' END AS matched_by
        FROM ruled LEFT JOIN fuzzy ON compact = text)"""


def _extract_first_number(text: str) -> str:
    return rf"try_cast(regexp_extract(replace({text}, ',', ''), '-?\d+(\.\d+)?') AS DOUBLE)"


def _finite_or_null(number: str) -> str:
    return f"list_filter([{number}], lambda x: isfinite(x))[1]"
