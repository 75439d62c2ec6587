WITH held AS (
    SELECT DISTINCT id, country, factory, trim(item, ' ') AS competency
    FROM (SELECT id, country, factory, unnest(string_split(competencies, ',')) AS item FROM employees)
    WHERE trim(item, ' ') <> ''
),
counted AS (
    SELECT country, factory, competency, 0 AS is_task FROM held
    UNION ALL
    SELECT country, factory, required_competency, 1 FROM tasks
),
gaps AS (
    SELECT country, factory, competency,
           sum(is_task)::BIGINT AS tasks, sum(1 - is_task)::BIGINT AS employees
    FROM counted GROUP BY ALL
)
SELECT *, tasks - employees AS gap,
       (rank() OVER (PARTITION BY country, factory ORDER BY tasks - employees DESC))::INT AS need_rank
FROM gaps
