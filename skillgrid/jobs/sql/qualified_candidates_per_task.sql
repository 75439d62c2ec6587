WITH items AS (
  SELECT DISTINCT employee_id, trim(unnest(string_split(competencies, ',')), ' ') AS item
  FROM employees WHERE competencies IS NOT NULL
), counted AS (
  SELECT t.task_id, t.required_competency,
         (SELECT count(*) FROM employees e WHERE e.position = t.required_position
            AND e.country = t.country AND e.factory = t.factory) AS candidates,
         (SELECT count(*) FROM employees e WHERE e.position = t.required_position
            AND e.country = t.country AND e.factory = t.factory
            AND EXISTS (SELECT 1 FROM items i WHERE i.employee_id = e.employee_id
                        AND i.item = t.required_competency AND i.item <> '')) AS qualified
  FROM tasks t
)
SELECT task_id, required_competency, candidates, qualified, qualified = 0 AS gap FROM counted
