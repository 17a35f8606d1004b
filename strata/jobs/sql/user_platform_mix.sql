-- Platforms, rows and most used platform per user.
WITH k AS (SELECT user_id, replace(lower(trim(platform)), '-', '_') AS platform_key
           FROM device_feed WHERE user_id IS NOT NULL AND platform IS NOT NULL),
c AS (SELECT user_id, platform_key, count(*) AS n FROM k GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, platform_key) AS rn FROM c)
SELECT user_id, count(*) AS platforms, sum(n) AS device_rows, max(CASE WHEN rn = 1 THEN platform_key END) AS main_platform
FROM r GROUP BY user_id
