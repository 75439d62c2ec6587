WITH items AS (
  SELECT DISTINCT employee_id, trim(unnest(string_split(competencies, ',')), ' ') AS item
  FROM employees WHERE competencies IS NOT NULL
), pairs AS (
  SELECT e.employee_id, t.deadline,
         EXISTS (SELECT 1 FROM items i WHERE i.employee_id = e.employee_id
                 AND i.item = t.required_competency AND i.item <> '') AS q
  FROM employees e JOIN tasks t
    ON e.position = t.required_position AND e.country = t.country AND e.factory = t.factory
)
SELECT e.employee_id,
       count(p.employee_id) AS candidate_tasks,
       count(*) FILTER (WHERE p.q) AS qualified_tasks,
       min(p.deadline) AS earliest_deadline
FROM employees e LEFT JOIN pairs p ON p.employee_id = e.employee_id
GROUP BY e.employee_id
