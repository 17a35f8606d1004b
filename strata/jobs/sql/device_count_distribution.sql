-- Users per device-row count with the rank of that count.
WITH c AS (SELECT user_id, count(*) AS device_count FROM device_feed GROUP BY user_id),
h AS (SELECT device_count, count(*) AS users FROM c GROUP BY device_count)
SELECT device_count, users,
       CAST(1 + coalesce(sum(users) OVER (ORDER BY device_count DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS rank
FROM h
