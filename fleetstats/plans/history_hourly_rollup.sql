-- Hourly rollup of landed history per host and metric.
WITH history_rows AS (
    SELECT
        i.host_id AS hostid,
        r.metric_name AS itemid,
        make_timestamp(h.clock * 1000000 + h.ns // 1000) AS clock_utc,
        h.value * r.factor AS value
    FROM zbx_history h
    JOIN zbx_items i ON h.itemid = i.itemid
    JOIN metric_rules r ON i.key_ = r.source_key
)
SELECT date_trunc('hour', clock_utc + INTERVAL 8 HOUR) AS ts_hour, hostid AS host_id, itemid AS metric_name,
    COUNT(*) AS sample_cnt, AVG(value) AS avg_value, MAX(value) AS max_value
FROM history_rows
GROUP BY 1, 2, 3
