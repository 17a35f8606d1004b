-- Each distinct device record once, with its earliest arrival.
SELECT build_number, dt_current_timestamp, id, manufacturer, model, platform, serial_number, uid, user_id, version,
       min(landed_at) AS first_landed_at
FROM device_feed
GROUP BY build_number, dt_current_timestamp, id, manufacturer, model, platform, serial_number, uid, user_id, version
