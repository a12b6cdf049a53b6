"""DuckDB reference SQL for the parts of the predefined queries that SQL can express. Tests compare the results."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts)
), shingles AS (
    SELECT DISTINCT is_item, id, shingle FROM (
        SELECT *, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
                            lead(word, 4) OVER w) AS shingle
        FROM words WINDOW w AS (PARTITION BY is_item, id ORDER BY place)
    ) WHERE place < greatest(n_words - 4, 1)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE is_item
), contained AS (
    SELECT id AS doc_id, item_id, CAST(count(*) AS DOUBLE) / n_shingles AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, n_shingles HAVING 100 * count(*) >= 75 * n_shingles
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id, coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id
"""

# The deterministic part of the source mix, solved by water-filling. Sources are ordered by how soon they hit their cap.
# Treating the wrong prefix as capped underestimates the level (words per unit weight), so the maximum level is correct.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
        CAST((row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS DOUBLE) AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (3 * sum(source_size) OVER rest - 2 * sum(source_size) OVER ()) / sum(weight) OVER rest AS level
    FROM sources
    WINDOW rest AS (ORDER BY source_size / weight, source ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
