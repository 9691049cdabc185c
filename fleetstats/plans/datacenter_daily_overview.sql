-- Hosts reporting CPU, mean CPU sample and tickets per local day and datacenter.
WITH placement AS (SELECT DISTINCT host_id, datacenter FROM host_meta),
samples AS (
    SELECT CAST(m.clock_utc + INTERVAL 8 HOUR AS DATE) AS stat_date, p.datacenter, m.hostid, m.value
    FROM metric_export m LEFT JOIN placement p ON m.hostid = p.host_id
    WHERE m.itemid = 'cpu_pct' AND m.value IS NOT NULL
),
cpu AS (SELECT stat_date, datacenter, COUNT(DISTINCT hostid) AS host_cnt, AVG(value) AS avg_cpu FROM samples GROUP BY 1, 2),
tickets AS (
    SELECT ticket_id, MIN(created_at_utc) AS created_at_utc, MIN(host_id) AS host_id
    FROM alert_ticket WHERE ticket_id IS NOT NULL GROUP BY ticket_id
),
tk AS (
    SELECT CAST(t.created_at_utc + INTERVAL 8 HOUR AS DATE) AS stat_date, p.datacenter, COUNT(DISTINCT t.ticket_id) AS ticket_cnt
    FROM tickets t LEFT JOIN placement p ON t.host_id = p.host_id GROUP BY 1, 2
)
SELECT COALESCE(c.stat_date, k.stat_date) AS stat_date,
    CASE WHEN c.stat_date IS NOT NULL THEN c.datacenter ELSE k.datacenter END AS datacenter,
    COALESCE(c.host_cnt, 0) AS host_cnt, c.avg_cpu, COALESCE(k.ticket_cnt, 0) AS ticket_cnt
FROM cpu c FULL OUTER JOIN tk k ON c.stat_date = k.stat_date AND c.datacenter IS NOT DISTINCT FROM k.datacenter
