SELECT country, factory,
       count(*) FILTER (WHERE deadline < DATE '2026-10-01') AS overdue,
       count(*) FILTER (WHERE deadline >= DATE '2026-10-01' AND deadline < DATE '2026-10-31') AS due_30_days,
       count(*) FILTER (WHERE deadline >= DATE '2026-10-31') AS later
FROM tasks GROUP BY ALL
