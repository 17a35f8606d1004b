-- Rows per event year, month and day of the device feed.
WITH d AS (SELECT DATE '1970-01-01' + CAST(floor(trunc(dt_current_timestamp / 1000.0) / 86400.0) AS INTEGER) AS dt FROM device_feed)
SELECT CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, CAST(day(dt) AS INTEGER) AS day, count(*) AS rows
FROM d GROUP BY ALL
