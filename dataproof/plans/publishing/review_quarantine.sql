-- Where each review goes, and why.
SELECT * EXCLUDE (reasons), if(reasons IS NULL, 'clean', 'quarantine') AS destination, reasons
FROM (
    SELECT course_review_id, course_id, user_id, loaded_at::TIMESTAMP AS loaded_at,
    nullif(concat_ws(
        ',',
        if(course_review_id IS NULL, 'null_id', NULL),
        if(count(course_review_id) OVER (PARTITION BY course_review_id) > 1, 'duplicate_id', NULL),
        if(course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses),
            'unknown_course', NULL),
        if(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users),
            'unknown_user', NULL),
        if(recommended IN (0, 1), NULL, 'bad_label')
    ), '') AS reasons
    FROM course_reviews
)
