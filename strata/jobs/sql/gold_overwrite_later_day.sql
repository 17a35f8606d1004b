-- After refreshes on 2025-01-05 and 2025-01-06, only the later load date remains.
SELECT 'obt' AS gold_table, DATE '2025-01-06' AS date, (SELECT count(*) FROM device_feed d JOIN subscription_feed s ON d.user_id = s.user_id) AS rows
UNION ALL SELECT 'partnerships', DATE '2025-01-06', (SELECT count(*) FROM (SELECT DISTINCT payment_method FROM subscription_feed))
UNION ALL SELECT 'devices_count_by_users', DATE '2025-01-06', (SELECT count(*) FROM (SELECT DISTINCT user_id FROM device_feed))
