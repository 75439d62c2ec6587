WITH due AS (
  SELECT country, factory, required_position, CAST(date_trunc('week', deadline) AS DATE) AS week_start,
         count(*) AS tasks
  FROM tasks GROUP BY ALL
), candidates AS (
  SELECT country, factory, position AS required_position, count(*) AS candidates FROM employees GROUP BY ALL
)
SELECT d.country, d.factory, d.required_position, d.week_start, d.tasks,
       coalesce(c.candidates, 0) AS candidates,
       CASE WHEN coalesce(c.candidates, 0) > 0 THEN d.tasks / c.candidates END AS tasks_per_candidate
FROM due d LEFT JOIN candidates c
  ON d.country = c.country AND d.factory = c.factory AND d.required_position = c.required_position
