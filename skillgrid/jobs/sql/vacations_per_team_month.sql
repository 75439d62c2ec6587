SELECT country, factory, department, team,
       CAST(date_trunc('month', planned_vacation_date) AS DATE) AS month, count(*) AS employees
FROM employees WHERE planned_vacation_date IS NOT NULL GROUP BY ALL
