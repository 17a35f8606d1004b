-- Rows per (payment method, status) and their share of the payment method's rows.
WITH c AS (SELECT payment_method, status, count(*) AS rows FROM subscription_feed GROUP BY ALL)
SELECT payment_method, status, rows, rows / sum(rows) OVER (PARTITION BY payment_method) AS share FROM c
