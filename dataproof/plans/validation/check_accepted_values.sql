-- The accounts of an unknown type.
SELECT user_id, account_type FROM app_users WHERE account_type NOT IN ('checking', 'savings')
