-- Request rows with one UTC time column.
SELECT remote_addr, CAST(timestamp_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts_utc, method, url, bytes, status
FROM access_log
