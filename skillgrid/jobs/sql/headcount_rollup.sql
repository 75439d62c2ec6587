SELECT CAST(4 - (grouping(country) + grouping(factory) + grouping(department) + grouping(team)) AS INTEGER) AS level,
       country, factory, department, team, count(*) AS employees
FROM employees
GROUP BY ROLLUP (country, factory, department, team)
