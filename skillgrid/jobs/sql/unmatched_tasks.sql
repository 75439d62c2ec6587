SELECT task_id, task_name, country, factory, required_position, required_competency, deadline
FROM tasks t
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.position = t.required_position
                  AND e.country = t.country AND e.factory = t.factory)
