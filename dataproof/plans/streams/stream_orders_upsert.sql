-- The latest valid line of each order.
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
),
orders AS (
    SELECT
        if(regexp_full_match(f[2], '[0-9]{1,18}'), try_cast(f[2] AS BIGINT), NULL) AS order_id,
        line_id,
        file_name,
        if(regexp_full_match(f[3], '[0-9]{1,18}'), try_cast(f[3] AS BIGINT), NULL) AS item_id,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
            THEN try_cast(f[4] AS DECIMAL(18, 2))
        END AS amount,
        landed_at
    FROM records
)
SELECT * EXCLUDE (landed_at)
FROM orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, line_id DESC) = 1
