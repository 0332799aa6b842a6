-- The missing values in each column of the users.
WITH missing AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon)
        FROM app_users
    )
)
SELECT
    column_name,
    (SELECT count(*) FROM app_users) AS total_count,
    failed_count,
    failed_count = 0 AS passed
FROM (UNPIVOT missing ON COLUMNS(*) INTO NAME column_name VALUE failed_count)
