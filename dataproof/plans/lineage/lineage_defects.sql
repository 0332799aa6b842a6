-- The entries of parent lists that make no edge of their own.
SELECT asset_key, parent, count(*) AS entries, CASE
    WHEN parent IS NULL THEN 'null'
    WHEN parent = asset_key THEN 'self'
    WHEN NOT known THEN 'unknown'
    WHEN entries > 1 THEN 'repeated'
END AS problem
FROM (
    SELECT *, parent IN (SELECT asset_key FROM assets) AS known
    FROM (SELECT asset_key, unnest(parents) AS parent FROM assets)
)
GROUP BY asset_key, parent, known
HAVING problem IS NOT NULL
