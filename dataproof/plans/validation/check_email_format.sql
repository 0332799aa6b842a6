-- The addresses that are not well-formed.
SELECT user_id, email
FROM app_users
WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}')
