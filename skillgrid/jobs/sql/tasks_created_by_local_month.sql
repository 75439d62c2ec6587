SELECT CAST(date_trunc('month', timezone('Europe/Moscow', timezone('UTC', created_at))) AS DATE) AS month,
       count(*) AS tasks, count(DISTINCT (country, factory)) AS sites
FROM tasks GROUP BY ALL
