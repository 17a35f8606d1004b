-- Payment-method counts, largest first, ties by payment method (nulls first), with positions.
WITH c AS (SELECT count(*) AS purchases_per_user_id, payment_method FROM subscription_feed GROUP BY payment_method)
SELECT purchases_per_user_id, payment_method,
       row_number() OVER (ORDER BY purchases_per_user_id DESC, payment_method ASC NULLS FIRST) AS position
FROM c ORDER BY position
