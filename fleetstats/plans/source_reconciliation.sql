-- Agreement of hourly means between the metric export and the monitoring history, per host and metric.
WITH export_hourly AS (
    SELECT date_trunc('hour', clock_utc + INTERVAL 8 HOUR) AS ts_hour, hostid AS host_id, itemid AS metric_name,
        AVG(CAST(round(CAST(value AS DECIMAL(38, 10)), 2) AS DECIMAL(6, 2))) AS avg_value
    FROM metric_export WHERE value IS NOT NULL GROUP BY 1, 2, 3
),
history_hourly AS (
    SELECT date_trunc('hour', make_timestamp(h.clock * 1000000 + h.ns // 1000) + INTERVAL 8 HOUR) AS ts_hour,
        i.host_id, r.metric_name, AVG(h.value * r.factor) AS avg_value
    FROM zbx_history h JOIN zbx_items i ON h.itemid = i.itemid JOIN metric_rules r ON i.key_ = r.source_key
    GROUP BY 1, 2, 3
)
SELECT e.host_id, e.metric_name, COUNT(*) AS shared_hours, AVG(abs(e.avg_value - h.avg_value)) AS mean_abs_diff,
    MAX(abs(e.avg_value - h.avg_value)) AS max_abs_diff
FROM export_hourly e JOIN history_hourly h USING (ts_hour, host_id, metric_name)
GROUP BY 1, 2
