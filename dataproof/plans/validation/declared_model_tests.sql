-- The results of the tests that the model of the reviews declares.
WITH failures (column_name, test_name, failed_count) AS (
    SELECT 'course_review_id', 'unique', count(course_review_id)
    FROM (SELECT course_review_id FROM course_reviews GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'course_review_id', 'not_null', count(*) - count(course_review_id) FROM course_reviews
    UNION ALL
    SELECT 'course_id', 'relationships', count(course_id)
    FROM course_reviews ANTI JOIN courses USING (course_id)
    UNION ALL
    SELECT 'user_id', 'relationships', count(user_id)
    FROM course_reviews ANTI JOIN app_users USING (user_id)
)
SELECT
    'course_reviews' AS model_name,
    column_name,
    test_name,
    (SELECT count(*) FROM course_reviews) AS total_count,
    failed_count,
    failed_count = 0 AS passed
FROM failures
