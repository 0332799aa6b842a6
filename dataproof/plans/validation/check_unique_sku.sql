-- The SKUs held by several courses.
SELECT
    sku,
    count(*) AS occurrences,
    count(*) - 1 AS surplus_rows,
    min(course_id) AS first_course_id,
    max(course_id) AS last_course_id
FROM courses
WHERE sku IS NOT NULL
GROUP BY sku
HAVING count(*) > 1
