-- The users' columns against their agreed types.
WITH agreed (column_name, expected_type) AS (
    VALUES
        ('user_id', 'bigint'), ('first_name', 'string'), ('last_name', 'string'),
        ('email', 'string'), ('phone', 'string'), ('account_type', 'string'),
        ('birth_date', 'date'), ('balance', 'decimal(5,2)'), ('signed_up_at', 'timestamp')
),
stored AS (
    SELECT
        column_name,
        replace(split_part(lower(column_type), ' ', 1), 'varchar', 'string') AS actual_type
    FROM (DESCRIBE app_users)
),
misfits AS (
    SELECT 'birth_date' AS column_name, count(birth_date) AS bad_values
    FROM app_users
    WHERE birth_date LIKE '0000%'
        OR strftime(try_strptime(birth_date, '%Y-%m-%d'), '%Y-%m-%d') IS DISTINCT FROM birth_date
    UNION ALL
    SELECT 'balance', count(*) FROM app_users WHERE abs(balance) >= 1000
)
SELECT
    column_name,
    expected_type,
    actual_type,
    CASE
        WHEN actual_type IS NULL THEN 'absent'
        WHEN expected_type IS NULL THEN 'extra'
        WHEN expected_type <> actual_type THEN 'mistyped'
        ELSE 'ok'
    END AS status,
    coalesce(bad_values, 0) AS bad_values
FROM agreed FULL JOIN stored USING (column_name) LEFT JOIN misfits USING (column_name)
