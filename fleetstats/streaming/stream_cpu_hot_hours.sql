-- Local hours in which a host's mean CPU sample (2-place values) reached 90 or more.
WITH samples AS (
    SELECT
        hostid AS host_id,
        date_trunc('hour', clock_utc + INTERVAL 8 HOUR) AS ts_hour,
        CAST(round(CAST(value AS DECIMAL(38, 10)), 2) AS DECIMAL(6, 2)) AS v
    FROM metric_export
    WHERE itemid = 'cpu_pct' AND value IS NOT NULL
)
SELECT host_id, ts_hour, COUNT(*) AS sample_cnt, AVG(v) AS avg_cpu
FROM samples
GROUP BY 1, 2
HAVING AVG(v) >= 90
