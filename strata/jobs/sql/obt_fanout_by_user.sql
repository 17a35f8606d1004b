-- Each user's contribution to the one big table.
WITH d AS (SELECT user_id, count(*) AS device_rows FROM device_feed WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (SELECT user_id, count(*) AS subscription_rows FROM subscription_feed WHERE user_id IS NOT NULL GROUP BY user_id),
j AS (SELECT d.user_id, device_rows, subscription_rows, device_rows * subscription_rows AS obt_rows FROM d JOIN s USING (user_id))
SELECT user_id, device_rows, subscription_rows, obt_rows, obt_rows / sum(obt_rows) OVER () AS share FROM j
