WITH items AS (
  SELECT trim(unnest(string_split(competencies, ',')), ' ') AS competency
  FROM employees WHERE competencies IS NOT NULL
), counts AS (
  SELECT competency, count(*) AS mentions FROM items WHERE competency <> '' GROUP BY competency
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY mentions DESC, competency) AS rank FROM counts
)
SELECT CAST(rank AS INTEGER) AS rank, competency, mentions FROM ranked WHERE rank <= 10
