-- Landing files (decoded feeds and raw lines) without a committed history entry.
WITH files AS (
  SELECT DISTINCT 'device' AS feed, landing_file AS file_path, landed_at FROM device_feed
  UNION SELECT DISTINCT 'subscription', landing_file, landed_at FROM subscription_feed
  UNION SELECT DISTINCT feed, file_path, landed_at FROM landing_lines)
SELECT * FROM files f
WHERE NOT EXISTS (SELECT 1 FROM load_history h
                  WHERE h.status = 'committed' AND h.feed = f.feed AND h.file_path = f.file_path)
