WITH items AS (
  SELECT DISTINCT id, country, factory, trim(unnest(string_split(competencies, ',')), ' ') AS competency
  FROM employees WHERE competencies IS NOT NULL
), supply AS (
  SELECT country, factory, competency, count(*) AS supply FROM items WHERE competency <> '' GROUP BY ALL
), demand AS (
  SELECT country, factory, required_competency AS competency, count(*) AS demand FROM tasks GROUP BY ALL
)
SELECT coalesce(s.country, d.country) AS country, coalesce(s.factory, d.factory) AS factory,
       coalesce(s.competency, d.competency) AS competency,
       coalesce(s.supply, 0) AS supply, coalesce(d.demand, 0) AS demand
FROM supply s FULL JOIN demand d
  ON s.country = d.country AND s.factory = d.factory AND s.competency = d.competency
