SELECT e.employee_id, t.task_id, e.planned_vacation_date, t.deadline,
       CAST(t.deadline - e.planned_vacation_date AS INTEGER) AS days_before_deadline
FROM employees e JOIN tasks t
  ON e.position = t.required_position AND e.country = t.country AND e.factory = t.factory
WHERE e.planned_vacation_date IS NOT NULL
  AND e.planned_vacation_date <= t.deadline
  AND e.planned_vacation_date >= t.deadline - 14
