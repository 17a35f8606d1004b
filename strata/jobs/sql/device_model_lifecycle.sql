-- First and last usable report per model and version.
SELECT model, version, CAST(make_timestamp(min(dt_current_timestamp) * 1000) AS DATE) AS first_report,
       CAST(make_timestamp(max(dt_current_timestamp) * 1000) AS DATE) AS last_report, count(*) AS reports
FROM device_feed
WHERE dt_current_timestamp >= epoch_ms(TIMESTAMP '1971-01-01') AND dt_current_timestamp - epoch_ms(landed_at) <= 86400000
GROUP BY ALL
