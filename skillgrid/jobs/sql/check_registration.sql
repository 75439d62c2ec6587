SELECT request_seq, 'user_name' AS field, 'missing' AS rule FROM signup_requests
WHERE user_name IS NULL OR user_name = ''
UNION ALL
SELECT request_seq, 'employee_id', 'missing' FROM signup_requests WHERE employee_id IS NULL OR employee_id = ''
UNION ALL
SELECT request_seq, 'password_hash', 'missing' FROM signup_requests WHERE password_hash IS NULL OR password_hash = ''
