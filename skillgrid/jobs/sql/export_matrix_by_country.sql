SELECT e.country AS employee_country, count(*) AS row_count
FROM employees e
LEFT JOIN tasks t ON e.position = t.required_position AND e.country = t.country AND e.factory = t.factory
GROUP BY ALL
