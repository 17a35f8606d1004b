-- Device rows per user, null user one group.
SELECT user_id, count(*) AS device_count FROM device_feed GROUP BY user_id
