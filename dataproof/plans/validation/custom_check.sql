-- The SKUs with a wrong check digit, and the reviews older than their course.
WITH results (asset_key, check_name, severity, total_count, failed_count) AS (
    SELECT 'courses', 'sku_check_digit', 'ERROR', count(*), count(*) FILTER (
        NOT regexp_full_match(sku, '[A-Z]{3}-[0-9]{9}')
        OR list_sum([
            if(place % 2 = 1, digits[place], [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digits[place] + 1])
            FOR place IN range(1, 10)
        ]) % 10 <> 0
    )
    FROM (SELECT sku, [try_cast(sku[i] AS INT) FOR i IN range(5, 14)] AS digits FROM courses)
    UNION ALL
    SELECT
        'course_reviews', 'review_after_publication', 'WARN',
        count(*), count(*) FILTER (created_at < published_at)
    FROM course_reviews LEFT JOIN courses USING (course_id)
)
SELECT *, failed_count = 0 AS passed FROM results
