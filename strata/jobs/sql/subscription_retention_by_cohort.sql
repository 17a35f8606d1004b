-- Every cohort in every month since its start.
WITH s AS (SELECT id, date_trunc('month', min(landed_at))::DATE AS cohort_month FROM subscription_feed GROUP BY id),
e AS (SELECT subscription_id AS id, date_trunc('month', min(cancelled_at))::DATE AS end_month FROM cancellations GROUP BY ALL),
m AS (SELECT unnest(generate_series((SELECT min(cohort_month) FROM s)::TIMESTAMP,
        (SELECT date_trunc('month', max(landed_at)) FROM subscription_feed)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month)
SELECT cohort_month, month, count(*) AS subscriptions, count(*) FILTER (end_month IS NULL OR end_month > month) AS still_open,
       still_open / subscriptions AS share
FROM s LEFT JOIN e USING (id) JOIN m ON m.month >= s.cohort_month GROUP BY ALL
