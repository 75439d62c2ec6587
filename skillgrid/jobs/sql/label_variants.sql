WITH labels AS (
  SELECT 'country' AS label_kind, country AS raw FROM employees UNION ALL SELECT 'country', country FROM tasks
  UNION ALL SELECT 'factory', factory FROM employees UNION ALL SELECT 'factory', factory FROM tasks
  UNION ALL SELECT 'position', position FROM employees UNION ALL SELECT 'position', required_position FROM tasks
  UNION ALL SELECT 'department', department FROM employees UNION ALL SELECT 'department', department FROM tasks
  UNION ALL SELECT 'team', team FROM employees UNION ALL SELECT 'team', team FROM tasks
), folded AS (
  SELECT label_kind, raw,
         lower(regexp_replace(raw, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS normalized
  FROM labels WHERE raw IS NOT NULL
)
SELECT label_kind, normalized, list_sort(list(DISTINCT raw)) AS spellings, count(*) AS occurrences
FROM folded GROUP BY ALL HAVING count(DISTINCT raw) >= 2
