-- The order records without an id, and the lines that are no records.
WITH fields AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),){6}') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS raw
    FROM order_csv
    WHERE line_no <> 1 AND line <> ''
),
records AS (
    SELECT *, [if(field IN ('', 'NA', 'NaN', 'null'), NULL, field) FOR field IN raw] AS f
    FROM fields
)
SELECT
    'orders' AS asset_key,
    'orders_id_has_no_nulls' AS check_name,
    count(f) AS total_count,
    count(f) - count(f[2]) AS failed_count,
    failed_count = 0 AS passed,
    count(*) - count(f) AS malformed_lines
FROM records
