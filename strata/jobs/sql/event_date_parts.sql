-- Distinct event dates of the device feed with year, month and day.
WITH d AS (SELECT DATE '1970-01-01' + CAST(floor(trunc(dt_current_timestamp / 1000.0) / 86400.0) AS INTEGER) AS dt_current FROM device_feed)
SELECT DISTINCT dt_current, CAST(year(dt_current) AS INTEGER) AS year, CAST(month(dt_current) AS INTEGER) AS month,
       CAST(day(dt_current) AS INTEGER) AS day FROM d
