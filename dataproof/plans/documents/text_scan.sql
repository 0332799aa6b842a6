-- The Markdown documents that have text, unchanged.
SELECT path, string_split(path, '/')[-1] AS name, content AS text
FROM deck_files
WHERE path LIKE '%.md' AND content <> ''
