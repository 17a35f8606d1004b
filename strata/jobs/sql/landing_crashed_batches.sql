-- Load runs with started files that the same run never committed.
WITH started AS (
  SELECT batch_id, feed, file_path, min(recorded_at) AS first_at FROM load_history
  WHERE status = 'started' GROUP BY ALL),
done AS (SELECT DISTINCT batch_id, feed, file_path FROM load_history WHERE status = 'committed')
SELECT s.batch_id, s.feed, count(*) AS files_started,
       count(*) FILTER (WHERE d.file_path IS NULL) AS files_uncommitted, min(s.first_at) AS started_at
FROM started s LEFT JOIN done d USING (batch_id, feed, file_path)
GROUP BY s.batch_id, s.feed
HAVING count(*) FILTER (WHERE d.file_path IS NULL) > 0
