-- Latest record per subscription id, ties broken as in the Spark job.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_current_timestamp DESC NULLS LAST,
           landed_at DESC, landing_file DESC, payment_method DESC NULLS LAST, payment_term DESC NULLS LAST,
           plan DESC NULLS LAST, status DESC NULLS LAST, subscription_term DESC NULLS LAST,
           uid DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM subscription_feed WHERE id IS NOT NULL)
SELECT dt_current_timestamp, id, payment_method, payment_term, plan, status, subscription_term, uid,
       user_id, landed_at
FROM r WHERE rn = 1
