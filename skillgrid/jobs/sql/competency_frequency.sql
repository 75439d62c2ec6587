WITH items AS (
  SELECT employee_id, trim(unnest(string_split(competencies, ',')), ' ') AS competency
  FROM employees WHERE competencies IS NOT NULL
)
SELECT competency, count(DISTINCT employee_id) AS employees, count(*) AS mentions
FROM items WHERE competency <> '' GROUP BY competency
