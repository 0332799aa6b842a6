-- The 20 assets that share the most tokens with each saved search.
WITH scored AS (
    SELECT search, asset_key, len(list_intersect(
        string_split(lower(search), ' '),
        [
            lower(token) FOR token IN regexp_extract_all(
                concat_ws(' ', asset_key, owner, description, array_to_string(tags, ' ')),
                '[\p{L}\p{N}]+'
            )
        ]
    ))::INT AS score
    FROM assets, (
        VALUES ('daily revenue'), ('Certified finance LEDGER'), ('weekly refund by customer')
    ) AS searches (search)
)
SELECT
    search,
    row_number() OVER (PARTITION BY search ORDER BY score DESC, asset_key)::INT AS place,
    asset_key,
    score
FROM scored
WHERE score > 0
QUALIFY place <= 20
