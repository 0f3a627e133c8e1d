"""DuckDB SQL equivalents of the CSV plans in :mod:`tallymill.plans.files`."""

from tallymill.plans.cells_sql import strict_number, strip, nullify_missing_tokens
from tallymill.plans.cleaning_sql import (
    SALES_COLUMN_NAMES,
    SALES_COLUMNS_SQL,
    cleaning_ctes,
)

_CSV_HEADERS = ["Order_ID", "Date", "Product", "Region", "Quantity", "Price", "Total"]
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*"

_FILE_VALIDATION_CTES = rf"""
    texts AS (SELECT file_id, regexp_replace(content, '^\x{{feff}}', '') AS text FROM sales_files),
    split_files AS (
        SELECT file_id, text,
               [[CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                 FOR field IN regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1)]
                FOR record IN regexp_extract_all(text, '{_RECORD_PATTERN}') IF record <> ''] AS records
        FROM texts),
    checked AS (
        SELECT file_id, records, records[1] AS header,
               [name FOR name IN {_CSV_HEADERS} IF NOT list_contains(records[1], name)] AS lacking,
               CASE WHEN text IS NULL THEN 'missing'
                    WHEN NOT regexp_matches(text, '[^\r\n]') THEN 'empty'
                    WHEN NOT regexp_full_match(text, '{_RECORD_PATTERN}(?:[\r\n]{_RECORD_PATTERN})*')
                      OR list_max([len(r) FOR r IN records]) > len(records[1]) THEN 'malformed'
                    WHEN len(lacking) > 0 THEN 'missing_columns' ELSE 'ok' END AS status
        FROM split_files)"""

CHECK_CSV_FILES = f"""
    WITH {_FILE_VALIDATION_CTES}
    SELECT file_id, status,
           CASE status WHEN 'missing_columns' THEN array_to_string(lacking, ',') END
             AS missing_columns,
           CASE status WHEN 'ok' THEN len(records) - 1 END AS record_count
    FROM checked"""

_SELECTED_COLUMNS = ", ".join(
    nullify_missing_tokens(f"fields[list_position(header, '{header}')]") + f" AS {name}"
    for name, header in zip(SALES_COLUMN_NAMES, _CSV_HEADERS)
)

SCAN_CSV_RAW = f"""
    WITH {_FILE_VALIDATION_CTES}
    SELECT file_id, record_no::INTEGER AS record_no, {_SELECTED_COLUMNS}
    FROM (SELECT file_id, header, unnest(records) AS fields,
                 unnest(range(len(records))) AS record_no
          FROM checked WHERE status = 'ok')
    WHERE record_no > 0"""

INFER_CSV_TYPES = rf"""
    WITH cells AS (
        SELECT file_id, unnest({_CSV_HEADERS}) AS column_name, unnest([{SALES_COLUMNS_SQL}]) AS cell
        FROM ({SCAN_CSV_RAW})),
    wanted AS (
        SELECT file_id, record_count, unnest({_CSV_HEADERS}) AS column_name
        FROM ({CHECK_CSV_FILES}) WHERE status = 'ok')
    SELECT file_id, column_name,
           CASE count(cell)
                WHEN 0 THEN 'empty'
                WHEN count(try_cast(regexp_extract({strip("cell")}, '^[+-]?\d+$') AS BIGINT))
                THEN 'integer'
                WHEN count({strict_number("cell")}) THEN 'float' ELSE 'text' END AS inferred_type,
           count(cell) AS value_count, record_count - count(cell) AS null_count
    FROM wanted LEFT JOIN cells USING (file_id, column_name)
    GROUP BY file_id, column_name, record_count"""

CLEAN_SALES_FILES = f"""
    WITH scanned AS ({SCAN_CSV_RAW}), {cleaning_ctes("scanned", "file_id, order_id", "record_no")}
    SELECT file_id, record_no, {SALES_COLUMNS_SQL} FROM cleaned"""

SINK_CSV = "SELECT row_id, {} FROM raw_sales".format(
    ", ".join(f"nullif({name}, '') AS {name}" for name in SALES_COLUMN_NAMES)
)
