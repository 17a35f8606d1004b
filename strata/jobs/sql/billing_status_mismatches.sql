-- The latest record of every subscription against its cancellation notices.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_current_timestamp DESC NULLS LAST, landed_at DESC, landing_file DESC,
                                plan DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM subscription_feed),
c AS (SELECT subscription_id, max(cancelled_at) AS cancelled_at FROM cancellations GROUP BY ALL)
SELECT id AS subscription_id, 'no_notice' AS issue, status, dt_current_timestamp AS record_ms, NULL AS cancelled_at
FROM r WHERE rn = 1 AND status = 'Cancelled' AND id NOT IN (SELECT subscription_id FROM c)
UNION ALL
SELECT id, 'not_cancelled', status, dt_current_timestamp, cancelled_at
FROM r JOIN c ON id = subscription_id WHERE rn = 1 AND status IS DISTINCT FROM 'Cancelled'
UNION ALL
SELECT subscription_id, 'unknown_subscription', NULL, NULL, cancelled_at FROM c WHERE subscription_id NOT IN (SELECT id FROM r)
