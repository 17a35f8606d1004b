-- Rows and raw spellings per normalised maker name (NFC, trimmed, lower-cased).
SELECT lower(trim(nfc_normalize(manufacturer))) AS manufacturer_key, count(*) AS device_rows,
       count(DISTINCT manufacturer) AS spellings
FROM device_feed GROUP BY 1
