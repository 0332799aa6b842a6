-- The full review summary, with the dates that late loads touched.
SELECT
    created_at::DATE AS review_date,
    course_id,
    count(*) AS reviews,
    coalesce(sum(rating), 0)::BIGINT AS rating_sum,
    max(max(loaded_at)) OVER (PARTITION BY review_date) >= TIMESTAMP '2024-01-29' AS refreshed
FROM course_reviews
WHERE created_at IS NOT NULL AND course_id IS NOT NULL
GROUP BY review_date, course_id
