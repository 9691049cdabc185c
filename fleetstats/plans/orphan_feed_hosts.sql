-- Host ids used by feeds but missing from the inventory.
SELECT 'metric_export' AS feed, hostid AS host_id, COUNT(*) AS row_cnt, MIN(clock_utc) AS first_seen, MAX(clock_utc) AS last_seen
FROM metric_export
WHERE hostid IS NOT NULL AND hostid NOT IN (SELECT host_id FROM host_meta WHERE host_id IS NOT NULL)
GROUP BY hostid
UNION ALL
SELECT 'alert_ticket', host_id, COUNT(*), MIN(created_at_utc), MAX(created_at_utc)
FROM alert_ticket
WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT host_id FROM host_meta WHERE host_id IS NOT NULL)
GROUP BY host_id
