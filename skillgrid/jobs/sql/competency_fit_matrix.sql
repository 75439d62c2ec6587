WITH items AS (
  SELECT DISTINCT employee_id, trim(unnest(string_split(competencies, ',')), ' ') AS item
  FROM employees WHERE competencies IS NOT NULL
)
SELECT e.employee_id, t.task_id, t.required_competency,
       EXISTS (SELECT 1 FROM items i WHERE i.employee_id = e.employee_id
               AND i.item = t.required_competency AND i.item <> '') AS has_required_competency
FROM employees e JOIN tasks t
  ON e.position = t.required_position AND e.country = t.country AND e.factory = t.factory
