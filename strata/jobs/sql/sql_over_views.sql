-- Subscription rows per payment method.
SELECT count(1) AS purchases_per_user_id, payment_method FROM subscription_feed GROUP BY payment_method
