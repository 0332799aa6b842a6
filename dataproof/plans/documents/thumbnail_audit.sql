-- The top-level thumbnails that are orphaned, empty or older than their PDF.
WITH visible AS (FROM deck_files WHERE regexp_full_match(path, 'slides/[^/.][^/]*'))
SELECT picture.path, pdf.path AS pdf_path, CASE
    WHEN pdf.path IS NULL THEN 'orphaned'
    WHEN picture.size_bytes = 0 THEN 'empty'
    WHEN picture.modified_at < pdf.modified_at THEN 'outdated'
END AS problem
FROM visible AS picture LEFT JOIN visible AS pdf
    ON pdf.path LIKE '%.pdf' AND regexp_replace(pdf.path, '\.pdf', '.jpg') = picture.path
WHERE picture.path LIKE '%.jpg' AND problem IS NOT NULL
