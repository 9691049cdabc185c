-- Inventory hosts silent for more than three days before the feed's end.
WITH feed_end AS (SELECT MAX(clock_utc) AS e FROM metric_export),
last AS (SELECT hostid, MAX(clock_utc) AS last_seen FROM metric_export GROUP BY hostid),
inventory AS (SELECT DISTINCT host_id FROM host_meta WHERE host_id IS NOT NULL)
SELECT i.host_id, l.last_seen, CAST((epoch_us(f.e) - epoch_us(l.last_seen)) // 3600000000 AS BIGINT) AS silent_hours
FROM inventory i CROSS JOIN feed_end f LEFT JOIN last l ON i.host_id = l.hostid
WHERE l.last_seen IS NULL OR l.last_seen < f.e - INTERVAL 3 DAY
