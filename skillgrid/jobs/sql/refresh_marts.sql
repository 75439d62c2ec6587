SELECT 'employees_staging' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'employees_mart', count(*) FROM employees
UNION ALL SELECT 'tasks_staging', count(*) FROM tasks
UNION ALL
SELECT 'competence', count(*) FROM (
  SELECT unnest(string_split(competencies, ',')) FROM employees
  WHERE competencies IS NOT NULL AND competencies <> '')
UNION ALL
SELECT 'employee_skills_matrix', count(*) FROM employees e
LEFT JOIN tasks t ON e.position = t.required_position AND e.country = t.country AND e.factory = t.factory
