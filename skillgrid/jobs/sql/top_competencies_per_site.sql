WITH items AS (
  SELECT DISTINCT id, country, factory, trim(unnest(string_split(competencies, ',')), ' ') AS competency
  FROM employees WHERE competencies IS NOT NULL
), held AS (
  SELECT country, factory, competency, count(*) AS employees
  FROM items WHERE competency <> '' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, factory
                               ORDER BY employees DESC, competency) AS rank
  FROM held
)
SELECT country, factory, CAST(rank AS INTEGER) AS rank, competency, employees FROM ranked WHERE rank <= 3
