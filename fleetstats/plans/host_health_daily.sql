-- CPU, memory and disk daily means per local day and host, and whether any reached 90.
WITH metric_daily AS (
    SELECT
        CAST(date_trunc('hour', clock_utc + INTERVAL 8 HOUR) AS DATE) AS stat_date,
        hostid AS host_id,
        itemid AS metric_name,
        AVG(CAST(round(CAST(value AS DECIMAL(38, 10)), 2) AS DECIMAL(6, 2))) AS avg_value
    FROM metric_export
    WHERE value IS NOT NULL AND itemid IN ('cpu_pct', 'mem_pct', 'disk_pct')
    GROUP BY 1, 2, 3
)
SELECT
    stat_date,
    host_id,
    MAX(avg_value) FILTER (WHERE metric_name = 'cpu_pct') AS cpu_avg,
    MAX(avg_value) FILTER (WHERE metric_name = 'mem_pct') AS mem_avg,
    MAX(avg_value) FILTER (WHERE metric_name = 'disk_pct') AS disk_avg,
    MAX(avg_value) >= 90 AS hot
FROM metric_daily
GROUP BY 1, 2
