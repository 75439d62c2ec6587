WITH sites AS (
  SELECT country, factory FROM employees UNION SELECT country, factory FROM tasks
)
SELECT s.country, s.factory,
  (SELECT count(*) FROM employees e WHERE e.country = s.country AND e.factory = s.factory) AS employees,
  (SELECT count(*) FROM tasks t WHERE t.country = s.country AND t.factory = s.factory) AS tasks,
  (SELECT count(*) FROM employees e WHERE e.country = s.country AND e.factory = s.factory
     AND EXISTS (SELECT 1 FROM tasks t WHERE t.country = e.country AND t.factory = e.factory
                 AND t.required_position = e.position)) AS matched_employees,
  (SELECT count(*) FROM tasks t WHERE t.country = s.country AND t.factory = s.factory
     AND NOT EXISTS (SELECT 1 FROM employees e WHERE t.country = e.country AND t.factory = e.factory
                     AND t.required_position = e.position)) AS tasks_without_candidate
FROM sites s
