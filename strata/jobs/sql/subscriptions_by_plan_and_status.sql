-- Subscriptions per (plan, status) on the latest record of every id; of rows tied on time, arrival
-- and file the one with the greatest plan counts, then the greatest status.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_current_timestamp DESC NULLS LAST,
                                landed_at DESC, landing_file DESC,
                                plan DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM subscription_feed WHERE id IS NOT NULL)
SELECT plan, status, count(*) AS subscriptions FROM r WHERE rn = 1 GROUP BY plan, status
