-- Governed samples: values outside 0 to 100 nulled, raw and masked host id.
SELECT hostid, itemid, clock_utc, CASE WHEN value BETWEEN 0 AND 100 THEN value END AS value_cleaned,
    hostid AS host_id_raw, 'H' || substr(hostid, 2, 2) || '***' AS host_id_masked
FROM metric_export
WHERE value IS NOT NULL
