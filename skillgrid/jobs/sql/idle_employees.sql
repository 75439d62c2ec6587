SELECT employee_id, employee_full_name, country, factory, position
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM tasks t WHERE e.position = t.required_position
                  AND e.country = t.country AND e.factory = t.factory)
