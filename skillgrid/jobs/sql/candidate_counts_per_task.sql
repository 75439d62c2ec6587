SELECT t.task_id, t.country, t.factory, t.required_position,
       (SELECT count(*) FROM employees e WHERE e.position = t.required_position
          AND e.country = t.country AND e.factory = t.factory) AS candidates
FROM tasks t
