-- The prompt for each Markdown document with an excerpt.
WITH bodies AS (
    SELECT path, coalesce(array_to_string(string_split(content, chr(10))[15:], chr(10)), '') AS text
    FROM deck_files
    WHERE path LIKE '%.md'
),
excerpts AS (
    SELECT *, rtrim(
        if(strlen(text) <= 10000, text, text[:list_max([
            length FOR length IN range(2500, 10001) IF strlen(text[:length]) <= 10000
        ])]),
        chr(10)
    ) AS excerpt
    FROM bodies
)
SELECT path, strlen(text) > 10000 AS truncated, concat_ws(
    chr(10),
    'Say in one or two sentences what this talk teaches.',
    'Title: ' || string_split(path, '/')[-1],
    'Content:',
    excerpt,
    'Description:'
) AS prompt
FROM excerpts
WHERE excerpt <> ''
