-- Latest record per device record id; rows tied on time, arrival and file are ordered by their
-- remaining columns, greatest first, as the Spark job does.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt_current_timestamp DESC NULLS LAST,
           landed_at DESC, landing_file DESC, build_number DESC NULLS LAST, manufacturer DESC NULLS LAST,
           model DESC NULLS LAST, platform DESC NULLS LAST, serial_number DESC NULLS LAST,
           uid DESC NULLS LAST, user_id DESC NULLS LAST, version DESC NULLS LAST) AS rn
  FROM device_feed WHERE id IS NOT NULL)
SELECT build_number, dt_current_timestamp, id, manufacturer, model, platform, serial_number, uid, user_id,
       version, landed_at
FROM r WHERE rn = 1
