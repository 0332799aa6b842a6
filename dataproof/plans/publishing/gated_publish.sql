-- The verdict on each day's load of reviews.
SELECT
    loaded_at::DATE AS load_date,
    count(*) AS total_count,
    count(*) FILTER (course_review_id IS NULL OR recommended IS NULL OR recommended NOT IN (0, 1))
        AS error_rows,
    count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS warn_rows,
    error_rows = 0 AS published,
    if(published, total_count, 0) AS published_rows
FROM course_reviews
GROUP BY load_date
