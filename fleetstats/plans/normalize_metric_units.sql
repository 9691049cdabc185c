-- Samples renamed, labelled and scaled by the rule table, with a range flag.
SELECT m.hostid AS host_id, COALESCE(r.metric_name, m.itemid) AS metric_name, m.clock_utc,
    CASE WHEN r.source_key IS NOT NULL THEN m.value * r.factor ELSE m.value END AS value_norm,
    r.unit,
    CASE WHEN r.source_key IS NOT NULL THEN r.valid_min <= m.value * r.factor
        AND (r.valid_max IS NULL OR m.value * r.factor <= r.valid_max) END AS in_range
FROM metric_export m
LEFT JOIN metric_rules r ON m.itemid = r.source_key
WHERE m.value IS NOT NULL
