WITH items AS (
  SELECT employee_id, trim(unnest(string_split(competencies, ',')), ' ') AS competency
  FROM employees
  WHERE competencies IS NOT NULL AND competencies <> ''
)
SELECT employee_id, competency,
       CAST(row_number() OVER (PARTITION BY employee_id
                               ORDER BY competency COLLATE en_us, competency) AS BIGINT)
         AS competency_order,
       md5(employee_id || competency) AS row_id
FROM items
