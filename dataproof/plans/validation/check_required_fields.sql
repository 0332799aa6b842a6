-- The users with a null or blank name or address.
SELECT user_id, array_to_string(missing, ',') AS missing_fields, len(missing)::INT AS missing_count
FROM (
    SELECT user_id, [
        name FOR name IN [
            if(trim(first_name, ' ') <> '', NULL, 'first_name'),
            if(trim(last_name, ' ') <> '', NULL, 'last_name'),
            if(trim(email, ' ') <> '', NULL, 'email')
        ] IF name IS NOT NULL
    ] AS missing
    FROM app_users
)
WHERE len(missing) > 0
