SELECT country, factory, CAST(date_trunc('week', deadline) AS DATE) AS week_start,
       count(*) AS tasks, count(DISTINCT required_position) AS distinct_positions
FROM tasks GROUP BY ALL
