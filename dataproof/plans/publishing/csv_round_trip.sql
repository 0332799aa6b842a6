-- The reviews, unchanged.
SELECT * REPLACE (created_at::TIMESTAMP AS created_at, loaded_at::TIMESTAMP AS loaded_at)
FROM course_reviews
