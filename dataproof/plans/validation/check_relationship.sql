-- The keys in reviews that have no parent row.
SELECT
    column_name, missing_key, count(*) AS orphan_rows, min(loaded_at)::TIMESTAMP AS first_loaded_at
FROM (
    SELECT 'course_id' AS column_name, course_id AS missing_key, loaded_at
    FROM course_reviews ANTI JOIN courses USING (course_id)
    UNION ALL
    SELECT 'user_id', user_id, loaded_at
    FROM course_reviews ANTI JOIN app_users USING (user_id)
)
WHERE missing_key IS NOT NULL
GROUP BY column_name, missing_key
