SELECT user_name, count(*) AS attempts, min(attempted_at) AS first_attempt, max(attempted_at) AS last_attempt,
       count(DISTINCT client_ip) AS clients,
       EXISTS (SELECT 1 FROM accounts a WHERE a.user_name = l.user_name) AS known
FROM login_requests l WHERE user_name IS NOT NULL GROUP BY user_name
