-- Whether each order file has data lines, and three row checks on those.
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
        file_name,
        line,
        if(regexp_full_match(f[2], '[0-9]{1,18}'), try_cast(f[2] AS BIGINT), NULL) AS order_id,
        if(regexp_full_match(f[3], '[0-9]{1,18}'), try_cast(f[3] AS BIGINT), NULL) AS item_id,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
            THEN try_cast(f[4] AS DECIMAL(18, 2))
        END AS amount,
        CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[5] >= '0001'
            THEN try_cast(f[5] AS DATE)
        END AS ordered_on,
        f
    FROM records
),
counted AS (
    SELECT
        file_name,
        count(line) AS total_count,
        (count(line) = 0)::BIGINT AS has_data,
        count(line) - count(f) AS line_is_record,
        count(*) FILTER (list_count(f[2:5]) > list_count([
            order_id::TEXT, item_id::TEXT, amount::TEXT, ordered_on::TEXT
        ])) AS values_fit_types,
        count(f) - count(order_id) AS order_id_not_null
    FROM (SELECT DISTINCT file_name FROM order_csv) LEFT JOIN typed USING (file_name)
    GROUP BY file_name
)
SELECT file_name, check_name, total_count, failed_count, failed_count = 0 AS passed
FROM (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (file_name, total_count))
    INTO NAME check_name VALUE failed_count
)
