-- Status changes between consecutive records of a subscription.
WITH h AS (SELECT id, status AS to_status, dt_current_timestamp AS ms,
             lag(status) OVER (PARTITION BY id ORDER BY dt_current_timestamp, landed_at, landing_file, status) AS from_status
           FROM subscription_feed WHERE status IS NOT NULL AND dt_current_timestamp IS NOT NULL)
SELECT id, from_status, to_status, count(*) AS changes, max(ms) AS last_change_ms
FROM h WHERE from_status <> to_status GROUP BY ALL
