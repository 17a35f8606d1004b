-- Device users with no subscription record.
SELECT user_id, count(*) AS device_rows FROM device_feed
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM subscription_feed WHERE user_id IS NOT NULL)
GROUP BY user_id
