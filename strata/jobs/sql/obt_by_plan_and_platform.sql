-- Pairs of the one big table and distinct users per (plan, platform).
SELECT s.plan, d.platform, count(*) AS obt_rows, count(DISTINCT d.user_id) AS users
FROM device_feed d JOIN subscription_feed s ON d.user_id = s.user_id
GROUP BY s.plan, d.platform
