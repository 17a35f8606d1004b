-- Rows per (model, version) and their share of the model's rows.
WITH c AS (SELECT model, version, count(*) AS rows FROM device_feed GROUP BY ALL)
SELECT model, version, rows, rows / sum(rows) OVER (PARTITION BY model) AS share FROM c
