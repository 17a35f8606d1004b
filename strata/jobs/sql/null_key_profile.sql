-- Null rows per column of both feeds.
SELECT 'device' AS feed, 'build_number' AS column_name, count(*) FILTER (WHERE build_number IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'dt_current_timestamp' AS column_name, count(*) FILTER (WHERE dt_current_timestamp IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'manufacturer' AS column_name, count(*) FILTER (WHERE manufacturer IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'model' AS column_name, count(*) FILTER (WHERE model IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'platform' AS column_name, count(*) FILTER (WHERE platform IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'serial_number' AS column_name, count(*) FILTER (WHERE serial_number IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'uid' AS column_name, count(*) FILTER (WHERE uid IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'version' AS column_name, count(*) FILTER (WHERE version IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'landing_file' AS column_name, count(*) FILTER (WHERE landing_file IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'device' AS feed, 'landed_at' AS column_name, count(*) FILTER (WHERE landed_at IS NULL) AS null_rows, count(*) AS total_rows FROM device_feed
UNION ALL
SELECT 'subscription' AS feed, 'dt_current_timestamp' AS column_name, count(*) FILTER (WHERE dt_current_timestamp IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
UNION ALL
SELECT 'subscription' AS feed, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
UNION ALL
SELECT 'subscription' AS feed, 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
UNION ALL
SELECT 'subscription' AS feed, 'payment_term' AS column_name, count(*) FILTER (WHERE payment_term IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
UNION ALL
SELECT 'subscription' AS feed, 'plan' AS column_name, count(*) FILTER (WHERE plan IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
UNION ALL
SELECT 'subscription' AS feed, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
UNION ALL
SELECT 'subscription' AS feed, 'subscription_term' AS column_name, count(*) FILTER (WHERE subscription_term IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
UNION ALL
SELECT 'subscription' AS feed, 'uid' AS column_name, count(*) FILTER (WHERE uid IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
UNION ALL
SELECT 'subscription' AS feed, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
UNION ALL
SELECT 'subscription' AS feed, 'landing_file' AS column_name, count(*) FILTER (WHERE landing_file IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
UNION ALL
SELECT 'subscription' AS feed, 'landed_at' AS column_name, count(*) FILTER (WHERE landed_at IS NULL) AS null_rows, count(*) AS total_rows FROM subscription_feed
