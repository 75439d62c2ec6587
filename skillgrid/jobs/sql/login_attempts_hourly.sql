SELECT date_trunc('hour', attempted_at) AS hour_start, count(*) AS attempts,
       count(DISTINCT user_name) AS distinct_names,
       count(*) FILTER (WHERE user_name IS NULL OR user_name = ''
                        OR user_name NOT IN (SELECT user_name FROM accounts)) AS unknown_attempts
FROM login_requests GROUP BY ALL
