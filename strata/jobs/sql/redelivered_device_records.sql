-- Device records found in more than one landing file.
SELECT id, uid, dt_current_timestamp, count(DISTINCT landing_file) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM device_feed
GROUP BY build_number, dt_current_timestamp, id, manufacturer, model, platform, serial_number, uid, user_id, version
HAVING count(DISTINCT landing_file) > 1
