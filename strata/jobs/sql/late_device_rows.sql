-- Late device rows per landing file (event time more than a day before arrival).
WITH l AS (SELECT landing_file, epoch_ms(landed_at) - dt_current_timestamp AS lateness_ms FROM device_feed)
SELECT landing_file, count(*) AS late_rows, max(lateness_ms) AS max_lateness_ms
FROM l WHERE lateness_ms > 86400000 GROUP BY landing_file
