"""Brute-force DuckDB reference queries for the corpus plans that can be expressed in SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# Requires a links(id, other) table containing every edge in both directions.
_GROUPS = """
    reach(id, other) AS (
        SELECT id, id FROM links
        UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id),
    components AS (SELECT id, min(other) AS smallest FROM reach GROUP BY id),
    degrees AS (SELECT id, count(*) AS degree FROM links GROUP BY id),
    linked AS (SELECT * FROM components JOIN degrees USING (id))"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE worded AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
    sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[i:i + 4], ' ')
            FOR i IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)]) AS shingles
        FROM worded),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS id, b.doc_id AS other
        FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))), {_GROUPS}
    SELECT doc_id, len(shingles) AS n_shingles, coalesce(smallest, doc_id) AS component_id
    FROM sets LEFT JOIN linked ON id = doc_id"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages),
    referring AS (
        SELECT *, CASE WHEN payload_bytes >= 100 THEN
            nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM referring"""

EMBEDDING_GROUPS = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x != 0]) > 0),
    links AS (
        SELECT a.vec_id AS id, b.vec_id AS other
        FROM usable a JOIN usable b ON a.vec_id != b.vec_id
        WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9), {_GROUPS}
    SELECT vec_id, coalesce(degree, 0) AS n_links, coalesce(smallest, vec_id) AS component_id,
           component_id = vec_id AS kept
    FROM embeddings LEFT JOIN linked ON id = vec_id"""

CONTAMINATION_REPORT = f"""
    WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT item_id, least(len(words), 10) AS length, unnest([
            array_to_string(words[i:i + 9], ' ')
            FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
        FROM items WHERE len(words) > 0),
    worded AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    passages AS (
        SELECT doc_id, length, unnest(range(1, len(words) - length + 2)) AS start, unnest([
            array_to_string(words[i:i + length - 1], ' ')
            FOR i IN range(1, len(words) - length + 2)]) AS passage
        FROM (SELECT *, unnest((SELECT list(DISTINCT length) FROM windows)) AS length FROM worded)),
    covered AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + length)) AS place
        FROM passages JOIN windows USING (passage, length)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item) AS items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM covered GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
           coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM worded LEFT JOIN hits USING (doc_id)"""
