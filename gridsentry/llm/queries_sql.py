"""DuckDB reference queries for testing the SQL-expressible parts of :mod:`gridsentry.llm.queries`.

The queries compare unhashed words across all pairs of texts and share no code with the operators.
"""

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CAPITALS = _BASE32[:26]


def _shingles_sql(table: str, key: str) -> str:
    lowercased = f"translate(text, '{_CAPITALS}', '{_CAPITALS.lower()}')"
    return rf"""
    SELECT *, count(*) OVER (PARTITION BY {key}) AS size FROM (
        SELECT DISTINCT {key}, unnest([
            array_to_string(words[first : first + 4], ' ')
            FOR first IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
        FROM (SELECT {key}, regexp_extract_all({lowercased}, '[^\x20\x09-\x0D]+') AS words FROM {table})
        WHERE len(words) > 0
    )"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED ({_shingles_sql("documents", "doc_id")}),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other_id FROM reachable r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other_id) AS component_id,
       doc_id = min(other_id) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id"""

BENCHMARK_LEAKS = f"""
SELECT doc_id, item_id, item.size AS item_shingles, count(*) AS shared_shingles,
       count(*) / item.size AS containment
FROM ({_shingles_sql("documents", "doc_id")}) doc
JOIN ({_shingles_sql("benchmark", "item_id")}) item USING (shingle)
GROUP BY doc_id, item_id, item.size HAVING 100 * count(*) >= 75 * item.size"""

# Base32-encode the SHA-1 digest: every five hex digits map to four Base32 characters.
ARCHIVED_PAGES = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           '{_BASE32}'[1 + (('0x' || substr(hash, n // 4 * 5 + 1, 5))::INT >> 15 - n % 4 * 5) % 32]
           FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hash,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)"""
