-- The reviews below and above each range rule.
WITH rules (column_name, low, high) AS (
    VALUES ('rating', 1::BIGINT, 5::BIGINT), ('recommended', 0, 1), ('course_review_id', 1, NULL)
),
cells AS (
    UNPIVOT (SELECT rating, recommended, course_review_id FROM course_reviews)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT
    column_name,
    low,
    high,
    (SELECT count(*) FROM course_reviews) AS total_count,
    count(*) FILTER (cell < low) AS below,
    count(*) FILTER (cell > high) AS above,
    below + above = 0 AS passed
FROM rules LEFT JOIN cells USING (column_name)
GROUP BY column_name, low, high
