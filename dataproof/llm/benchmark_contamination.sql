WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), split AS (
    SELECT is_document, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, size, words[place:place + size - 1] AS passage
    FROM (
        SELECT id, words, least(len(words), 10) AS size,
               unnest(range(1, greatest(len(words) - 8, 2))) AS place
        FROM split WHERE NOT is_document AND len(words) > 0
    )
), occurrences AS (
    SELECT id, place, size, item_id
    FROM (
        SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place,
               unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
        FROM split, (SELECT DISTINCT size FROM windows) WHERE is_document
    ) JOIN windows USING (size, passage)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word FROM occurrences)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE is_document
