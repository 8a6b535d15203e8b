"""Brute-force DuckDB reference queries that provide expected results for the corpus tests."""

WORD_PAIR_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, unnest(CASE WHEN len(words) < 2 THEN words
            ELSE [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] END) AS shingle
        FROM worded)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(min(n), 0)::BIGINT AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    FROM placed
    ANTI JOIN (SELECT doc_id, place + step AS place FROM repeats, range(13) t(step))
    USING (doc_id, place)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""


def _build_assignment_sql(step: int) -> str:
    """Build CTEs that assign subvectors to their nearest ``book<step>`` centroids and update them."""
    return f"""
assigned{step} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((c.value - b.value) * (c.value - b.value)) AS error
    FROM components c JOIN book{step} b USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
), book{step + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce((total - (total % n + n) % n) // n, value) AS value
    FROM book{step} LEFT JOIN (
        SELECT part, entry, place, sum(value) AS total, count(*) AS n
        FROM components JOIN assigned{step} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""


EMBEDDING_CODES_SQL = f"""
WITH usable AS (
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, place // (len(embedding) // 8) AS part, place,
        floor(4096 * embedding[place + 1]::DOUBLE)::BIGINT AS value
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM usable)
), book0 AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, value
    FROM components QUALIFY entry < 16
), {", ".join(map(_build_assignment_sql, range(7)))}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(a.error)::BIGINT AS error,
    (sum(sum(a.error)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(value, ',' ORDER BY part, entry, place)) FROM book6)
        AS codebooks_sha256
FROM assigned6 a JOIN usable USING (vec_id)
GROUP BY vec_id, label
"""
