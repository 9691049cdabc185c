-- Samples checked against a unit rule, and those outside its valid range, per local day, host and metric.
WITH checked AS (
    SELECT
        CAST(m.clock_utc + INTERVAL 8 HOUR AS DATE) AS stat_date,
        m.hostid AS host_id,
        r.metric_name,
        r.valid_min <= m.value * r.factor AND (r.valid_max IS NULL OR m.value * r.factor <= r.valid_max) AS in_range
    FROM metric_export m
    JOIN metric_rules r ON m.itemid = r.source_key
    WHERE m.value IS NOT NULL
)
SELECT stat_date, host_id, metric_name, COUNT(*) AS sample_cnt, COUNT(*) FILTER (WHERE NOT in_range) AS violation_cnt
FROM checked
GROUP BY 1, 2, 3
