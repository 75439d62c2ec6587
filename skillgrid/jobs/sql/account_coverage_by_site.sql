SELECT country, factory, count(*) AS employees,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.employee_id = e.employee_id)) AS with_account,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.employee_id = e.employee_id)) / count(*) AS share
FROM employees e GROUP BY ALL
