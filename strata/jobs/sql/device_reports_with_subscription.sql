-- All records a user had at the moment of a report, ranked; the first one is the report's.
WITH d AS (SELECT *, row_number() OVER () AS n FROM device_feed),
c AS (SELECT d.n, s.*, row_number() OVER (PARTITION BY d.n ORDER BY s.dt_current_timestamp DESC, s.landed_at DESC NULLS LAST,
        s.landing_file DESC NULLS LAST, s.id DESC NULLS LAST, s.plan DESC NULLS LAST, s.status DESC NULLS LAST,
        s.payment_method DESC NULLS LAST, s.payment_term DESC NULLS LAST) AS place
      FROM d JOIN subscription_feed s ON s.user_id = d.user_id AND s.dt_current_timestamp <= d.dt_current_timestamp)
SELECT d.id, d.user_id, d.dt_current_timestamp, d.model, d.platform, d.version, c.id AS subscription_id,
       c.dt_current_timestamp AS subscription_ms, c.plan, c.status, c.payment_method, c.payment_term
FROM d LEFT JOIN c ON c.n = d.n AND c.place = 1
