-- Device reports per event date and lag bucket.
WITH l AS (SELECT DATE '1970-01-01' + CAST(floor(trunc(dt_current_timestamp / 1000.0) / 86400.0) AS INTEGER) AS event_date,
             (epoch_ms(landed_at) - dt_current_timestamp) / 3600000.0 AS hours FROM device_feed WHERE dt_current_timestamp IS NOT NULL),
b AS (SELECT event_date, (SELECT min(h) FROM (VALUES (0), (1), (6), (24), (48), (168), (720)) v(h) WHERE hours <= h) AS lag_hours FROM l)
SELECT event_date, lag_hours, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM b GROUP BY event_date, lag_hours
