-- Data-quality problems per feed and check.
WITH known AS (SELECT DISTINCT host_id FROM host_meta WHERE host_id IS NOT NULL),
m AS (
    SELECT COUNT(*) AS total,
        COUNT(*) FILTER (WHERE value IS NULL) AS null_value,
        COUNT(*) FILTER (WHERE value < 0 OR (value > 100 AND itemid IN ('cpu_pct', 'mem_pct', 'disk_pct'))) AS out_of_range,
        COUNT(*) FILTER (WHERE hostid IS NULL OR hostid NOT IN (SELECT host_id FROM known)) AS unknown_host,
        COUNT(*) FILTER (WHERE itemid IS NULL OR itemid NOT IN ('cpu_pct', 'mem_pct', 'disk_pct', 'net_in_kbps')) AS unknown_metric,
        COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM metric_export)) AS repeated_row
    FROM metric_export
),
a AS (
    SELECT COUNT(*) AS total,
        COUNT(*) FILTER (WHERE timestamp_utc IS NULL) AS null_time,
        COUNT(*) FILTER (WHERE bytes IS NULL OR NOT regexp_full_match(bytes, '[0-9]+')) AS bad_bytes,
        COUNT(*) FILTER (WHERE url IS NULL) AS null_url,
        COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM access_log)) AS repeated_row
    FROM access_log
),
t AS (
    SELECT COUNT(*) AS total,
        COUNT(*) FILTER (WHERE ticket_id IS NULL) AS null_ticket_id,
        COUNT(*) FILTER (WHERE host_id IS NULL OR host_id NOT IN (SELECT host_id FROM known)) AS unknown_host,
        COUNT(*) FILTER (WHERE duration_min IS NULL) AS null_duration,
        COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM alert_ticket)) AS repeated_row
    FROM alert_ticket
),
h AS (
    SELECT COUNT(*) AS total, COUNT(*) - COUNT(DISTINCT host_id) AS repeated_host_id,
        COUNT(*) FILTER (WHERE datacenter IS NULL) AS null_datacenter
    FROM host_meta
)
SELECT 'metric_export' AS feed, 'null_value' AS check_name, null_value AS bad_rows, total AS total_rows FROM m
UNION ALL SELECT 'metric_export', 'out_of_range', out_of_range, total FROM m
UNION ALL SELECT 'metric_export', 'unknown_host', unknown_host, total FROM m
UNION ALL SELECT 'metric_export', 'unknown_metric', unknown_metric, total FROM m
UNION ALL SELECT 'metric_export', 'repeated_row', repeated_row, total FROM m
UNION ALL SELECT 'access_log', 'null_time', null_time, total FROM a
UNION ALL SELECT 'access_log', 'bad_bytes', bad_bytes, total FROM a
UNION ALL SELECT 'access_log', 'null_url', null_url, total FROM a
UNION ALL SELECT 'access_log', 'repeated_row', repeated_row, total FROM a
UNION ALL SELECT 'alert_ticket', 'null_ticket_id', null_ticket_id, total FROM t
UNION ALL SELECT 'alert_ticket', 'unknown_host', unknown_host, total FROM t
UNION ALL SELECT 'alert_ticket', 'null_duration', null_duration, total FROM t
UNION ALL SELECT 'alert_ticket', 'repeated_row', repeated_row, total FROM t
UNION ALL SELECT 'host_meta', 'repeated_host_id', repeated_host_id, total FROM h
UNION ALL SELECT 'host_meta', 'null_datacenter', null_datacenter, total FROM h
