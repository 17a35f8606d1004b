-- Subscribers with no device report.
SELECT user_id, count(*) AS subscription_rows FROM subscription_feed
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM device_feed WHERE user_id IS NOT NULL)
GROUP BY user_id
