SELECT time_bucket(INTERVAL 10 MINUTES, attempted_at) AS window_start, user_name,
       count(*) AS attempts, count(DISTINCT client_ip) AS clients
FROM login_requests
WHERE user_name IS NOT NULL AND (user_name = '' OR user_name NOT IN (SELECT user_name FROM accounts))
GROUP BY ALL HAVING count(*) >= 5
