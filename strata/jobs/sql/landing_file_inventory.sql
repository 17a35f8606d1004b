-- Rows, distinct ids and users, event-time range and arrival per landing file.
SELECT 'device' AS feed, landing_file, count(*) AS rows, count(DISTINCT id) AS distinct_ids, count(DISTINCT user_id) AS users,
       min(dt_current_timestamp) AS min_event_ms, max(dt_current_timestamp) AS max_event_ms, min(landed_at) AS landed_at
FROM device_feed GROUP BY landing_file
UNION ALL
SELECT 'subscription', landing_file, count(*), count(DISTINCT id), count(DISTINCT user_id),
       min(dt_current_timestamp), max(dt_current_timestamp), min(landed_at)
FROM subscription_feed GROUP BY landing_file
