-- Tickets grouped per host into incidents separated by gaps over 30 minutes.
WITH tickets AS (SELECT DISTINCT ticket_id, host_id, created_at_utc FROM alert_ticket WHERE ticket_id IS NOT NULL AND host_id IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN LAG(created_at_utc) OVER w IS NULL OR created_at_utc > LAG(created_at_utc) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
    FROM tickets WINDOW w AS (PARTITION BY host_id ORDER BY created_at_utc, ticket_id)
),
numbered AS (SELECT *, SUM(s) OVER (PARTITION BY host_id ORDER BY created_at_utc, ticket_id ROWS UNBOUNDED PRECEDING) AS incident FROM flagged)
SELECT host_id, MIN(created_at_utc) AS incident_start, MAX(created_at_utc) AS incident_end, COUNT(*) AS ticket_cnt,
    arg_min(ticket_id, (created_at_utc, ticket_id)) AS first_ticket_id
FROM numbered GROUP BY host_id, incident
