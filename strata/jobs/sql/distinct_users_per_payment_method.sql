-- Distinct subscribers and rows per payment method.
SELECT payment_method, count(DISTINCT user_id) AS users, count(*) AS rows FROM subscription_feed GROUP BY payment_method
