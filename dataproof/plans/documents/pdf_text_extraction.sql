-- The first five pages of each top-level PDF that is readable and has text.
WITH openings AS (
    SELECT
        *,
        ifnull(array_to_string([ifnull(p, '') FOR p IN page_texts[:5]], chr(10)), '') AS opening
    FROM deck_files
    WHERE regexp_full_match(path, 'slides/[^/]*') AND path ILIKE '%.pdf'
)
SELECT
    path,
    CASE
        WHEN page_texts IS NULL THEN 'unreadable'
        WHEN regexp_matches(opening, '\S') THEN 'extracted'
        ELSE 'blank'
    END AS status,
    len(page_texts)::INT AS page_count,
    if(status = 'extracted', opening, NULL) AS text
FROM openings
