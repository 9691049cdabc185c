-- Monitoring history as raw metric rows.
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
SELECT * FROM history_rows
