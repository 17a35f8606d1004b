-- Row count of each gold table after one refresh.
SELECT 'obt' AS gold_table, (SELECT count(*) FROM device_feed d JOIN subscription_feed s ON d.user_id = s.user_id) AS row_count
UNION ALL SELECT 'partnerships', (SELECT count(*) FROM (SELECT DISTINCT payment_method FROM subscription_feed))
UNION ALL SELECT 'devices_count_by_users', (SELECT count(*) FROM (SELECT DISTINCT user_id FROM device_feed))
UNION ALL SELECT 'devices', (SELECT count(*) FROM device_feed)
