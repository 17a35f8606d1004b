-- Device rows equal in all twelve columns, with their number of copies.
SELECT *, count(*) AS copies FROM device_feed GROUP BY ALL HAVING count(*) > 1
