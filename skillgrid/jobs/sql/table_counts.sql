SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL
SELECT 'tasks', count(*) FROM tasks
