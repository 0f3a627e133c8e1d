"""DuckDB SQL equivalents of the plans in :mod:`tallymill.plans.spellings` that SQL can express."""

from tallymill.plans.cells_sql import fuzzy_match_query, normalize_cell

_UNMATCHED_SPELLINGS = (
    "SELECT spelling FROM spellings ANTI JOIN vocabulary ON spelling = known"
)

MATCH_PRODUCT_VOCABULARY = f"""
    WITH spellings AS (
        SELECT lower({normalize_cell("product_name")}) AS spelling, count(*) AS row_count
        FROM raw_transactions WHERE spelling IS NOT NULL GROUP BY spelling),
    vocabulary AS (
        SELECT DISTINCT lower({normalize_cell("product_name")}) AS known
        FROM revenue_data WHERE known IS NOT NULL),
    matches AS (
        SELECT * FROM ({fuzzy_match_query(_UNMATCHED_SPELLINGS, "SELECT known FROM vocabulary")})
        UNION ALL
        SELECT known, known, 1 FROM vocabulary)
    SELECT spelling, row_count, name AS matched_name, similarity
    FROM spellings LEFT JOIN matches ON spelling = text"""
