-- Each ticket's host CPU samples in the hour before it was raised.
WITH tickets AS (SELECT DISTINCT ticket_id, host_id, created_at_utc FROM alert_ticket WHERE ticket_id IS NOT NULL AND host_id IS NOT NULL),
cpu AS (SELECT hostid, clock_utc, value FROM metric_export WHERE itemid = 'cpu_pct' AND value IS NOT NULL)
SELECT t.ticket_id, t.host_id, t.created_at_utc, COUNT(c.value) AS cpu_sample_cnt, AVG(c.value) AS cpu_avg, MAX(c.value) AS cpu_max
FROM tickets t
LEFT JOIN cpu c ON c.hostid = t.host_id AND c.clock_utc >= t.created_at_utc - INTERVAL 1 HOUR AND c.clock_utc < t.created_at_utc
GROUP BY 1, 2, 3
