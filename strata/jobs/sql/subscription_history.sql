-- States of each subscription; runs of equal neighbouring states are numbered and merged.
WITH t AS (SELECT * FROM subscription_feed WHERE dt_current_timestamp IS NOT NULL),
l AS (SELECT *, rank() OVER (PARTITION BY id, dt_current_timestamp ORDER BY landed_at DESC, landing_file DESC) AS r FROM t),
s AS (SELECT id, dt_current_timestamp AS ms, max(user_id) AS user_id, max(payment_method) AS payment_method,
        max(payment_term) AS payment_term, max(plan) AS plan, max(status) AS status, max(subscription_term) AS subscription_term
      FROM l WHERE r = 1 GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ms)
        - row_number() OVER (PARTITION BY id, user_id, payment_method, payment_term, plan, status, subscription_term ORDER BY ms) AS run
      FROM s),
m AS (SELECT id, user_id, payment_method, payment_term, plan, status, subscription_term, run, min(ms) AS valid_from_ms FROM n GROUP BY ALL)
SELECT id, user_id, payment_method, payment_term, plan, status, subscription_term, valid_from_ms,
       lead(valid_from_ms) OVER (PARTITION BY id ORDER BY valid_from_ms) AS valid_to_ms
FROM m
