SELECT 'employees' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM employees WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'employees', 'employee_id', employee_id, count(*) FROM employees
WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'tasks', 'id', CAST(id AS VARCHAR), count(*) FROM tasks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'tasks', 'task_id', task_id, count(*) FROM tasks WHERE task_id IS NOT NULL GROUP BY task_id HAVING count(*) > 1
