"""DuckDB SQL reference implementations of selected corpus queries, not designed to scale."""

BENCHMARK_MATCHES = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), counts AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
        CAST(sum(tf) OVER (PARTITION BY id) AS BIGINT) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counts WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, CAST(sum(tf) AS BIGINT) AS total FROM postings
), scored AS (
    SELECT c.id AS item_id, p.doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * documents + 2) / (2 * df + 1))) AS BIGINT)
        * ((1000000000 * p.tf) // (1000 * p.tf + 8 * (10 + (90 * n * documents) // total)))
    ) AS BIGINT) AS score
    FROM counts c JOIN postings p USING (term), corpus
    WHERE c.is_item
    GROUP BY ALL
)
SELECT item_id,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
    doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""
