SELECT CAST(timezone('UTC', attempted_at) AS DATE) AS day, count(*) AS attempts,
       count(DISTINCT user_name) FILTER (WHERE user_name IN (SELECT user_name FROM accounts)) AS active_accounts
FROM login_requests GROUP BY ALL
