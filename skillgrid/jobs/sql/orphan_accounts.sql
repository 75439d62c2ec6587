SELECT user_name, employee_id FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = a.employee_id)
