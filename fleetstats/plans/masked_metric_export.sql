-- Governed samples with only the masked host id.
SELECT 'H' || substr(hostid, 2, 2) || '***' AS host_id_masked, itemid, clock_utc,
    CASE WHEN value BETWEEN 0 AND 100 THEN value END AS value_cleaned
FROM metric_export
WHERE value IS NOT NULL
