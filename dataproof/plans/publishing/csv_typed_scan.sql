-- The typed values and the status of each order line.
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
typed AS (
    SELECT
        line_id,
        if(regexp_full_match(f[2], '[0-9]{1,18}'), try_cast(f[2] AS BIGINT), NULL) AS order_id,
        if(regexp_full_match(f[3], '[0-9]{1,18}'), try_cast(f[3] AS BIGINT), NULL) AS item_id,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
            THEN try_cast(f[4] AS DECIMAL(18, 2))
        END AS amount,
        CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[5] >= '0001'
            THEN try_cast(f[5] AS DATE)
        END AS ordered_on,
        f[6] AS note,
        f
    FROM records
)
SELECT * EXCLUDE (f), CASE
    WHEN f IS NULL THEN 'malformed'
    WHEN [field IS NULL FOR field IN f[2:5]]
        <> [order_id IS NULL, item_id IS NULL, amount IS NULL, ordered_on IS NULL] THEN 'bad_value'
    ELSE 'ok'
END AS status
FROM typed
