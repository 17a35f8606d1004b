-- Distinct normalised serials and rows per event day and normalised platform.
WITH k AS (
  SELECT DATE '1970-01-01' + CAST(floor(trunc(dt_current_timestamp / 1000.0) / 86400.0) AS INTEGER) AS event_date,
         replace(lower(trim(platform)), '-', '_') AS platform_key,
         upper(trim(serial_number)) AS serial_key
  FROM device_feed)
SELECT event_date, platform_key, count(DISTINCT serial_key) AS devices, count(*) AS rows
FROM k WHERE event_date IS NOT NULL GROUP BY event_date, platform_key
