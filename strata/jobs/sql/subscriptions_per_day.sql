-- Records, distinct ids and distinct subscribers per event day.
SELECT DATE '1970-01-01' + CAST(floor(trunc(dt_current_timestamp / 1000.0) / 86400.0) AS INTEGER) AS event_date, count(*) AS records, count(DISTINCT id) AS ids, count(DISTINCT user_id) AS users
FROM subscription_feed GROUP BY 1
