"""DuckDB reference SQL used by the tests, for the queries that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

_LINKED_DOCUMENTS_CTE = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 4, 1)),
        lambda n: array_to_string(words[n + 1 : n + 5], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
), components AS (
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
)"""

NEAR_DUPLICATES_SQL = f"{_LINKED_DOCUMENTS_CTE} SELECT * FROM components"

LINK_COUNTS_SQL = f"""{_LINKED_DOCUMENTS_CTE}
SELECT *, (SELECT count(*) FROM links WHERE links.doc_id = components.doc_id) AS n_links
FROM components
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[^\x09-\x0D -/:-@\[-`{-~]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(list_transform(range(len(words) - width + 1),
        lambda n: array_to_string(words[n + 1 : n + width], ' '))) AS shingle
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), matches AS (
    SELECT shingles.id AS doc_id, items.id AS item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY shingles.id, items.id, size HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""
