-- The top-level files that match each pattern.
SELECT pattern, name, size_bytes, count(name) OVER (PARTITION BY pattern) AS file_count
FROM (VALUES ('*.pdf'), ('*.md'), ('*.jpg'), ('*.key')) AS patterns (pattern)
LEFT JOIN (
    SELECT path[8:] AS name, size_bytes
    FROM deck_files
    WHERE regexp_full_match(path, 'slides/[^/]*')
) ON ends_with(name, pattern[2:])
