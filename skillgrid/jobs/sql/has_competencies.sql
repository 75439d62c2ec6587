SELECT employee_id, competencies FROM employees
WHERE competencies IS NOT NULL AND competencies <> ''
