-- Distinct event dates of the subscription feed.
SELECT DISTINCT DATE '1970-01-01' + CAST(floor(trunc(dt_current_timestamp / 1000.0) / 86400.0) AS INTEGER) AS date_time FROM subscription_feed
