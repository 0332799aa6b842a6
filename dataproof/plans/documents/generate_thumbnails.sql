-- Whether each top-level PDF needs a thumbnail, and its first page if so.
WITH pdfs AS (
    SELECT *, regexp_replace(path, '\.pdf', '.jpg') AS output_path
    FROM deck_files
    WHERE regexp_full_match(path, 'slides/[^/.][^/]*') AND path LIKE '%.pdf'
)
SELECT
    path,
    output_path,
    if(taken, 'skip', 'generate') AS action,
    if(taken, NULL, page_texts[1]) AS preview
FROM (SELECT *, output_path IN (SELECT path FROM deck_files) AS taken FROM pdfs)
