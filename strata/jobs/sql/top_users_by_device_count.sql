-- Users whose competition rank by device rows is at most 10 (null user_id is one group).
WITH c AS (SELECT user_id, count(*) AS device_count FROM device_feed GROUP BY user_id),
r AS (SELECT user_id, device_count, CAST(rank() OVER (ORDER BY device_count DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10 ORDER BY rank
