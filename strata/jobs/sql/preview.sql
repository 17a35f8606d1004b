-- The first 20 device rows in a total order.
SELECT * FROM device_feed
ORDER BY id NULLS FIRST, dt_current_timestamp NULLS FIRST, landing_file NULLS FIRST, landed_at NULLS FIRST,
         uid NULLS FIRST, build_number NULLS FIRST, manufacturer NULLS FIRST, model NULLS FIRST,
         platform NULLS FIRST, serial_number NULLS FIRST, user_id NULLS FIRST, version NULLS FIRST
LIMIT 20
