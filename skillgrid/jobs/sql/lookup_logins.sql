SELECT l.attempt_id, l.user_name, a.user_name IS NOT NULL AS found, a.employee_id
FROM login_requests l
LEFT JOIN accounts a ON a.user_name = l.user_name AND a.user_name <> ''
