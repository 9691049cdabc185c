-- Tickets per host and alert type, and those raised within an hour after another ticket of the same host and type was resolved.
WITH per_ticket AS (
    SELECT ticket_id, host_id, alert_type, MIN(created_at_utc) AS created,
        MIN(CASE WHEN status = 'resolved' THEN updated_at_utc END) AS resolved
    FROM alert_ticket
    WHERE ticket_id IS NOT NULL AND host_id IS NOT NULL
    GROUP BY 1, 2, 3
),
flaps AS (
    SELECT DISTINCT b.ticket_id, b.host_id, b.alert_type
    FROM per_ticket b
    JOIN per_ticket a
        ON a.host_id = b.host_id AND a.alert_type IS NOT DISTINCT FROM b.alert_type AND a.ticket_id <> b.ticket_id
        AND a.resolved <= b.created AND a.resolved >= b.created - INTERVAL 60 MINUTE
)
SELECT p.host_id, p.alert_type, COUNT(*) AS ticket_cnt, COUNT(f.ticket_id) AS flap_cnt
FROM per_ticket p
LEFT JOIN flaps f ON f.ticket_id = p.ticket_id AND f.host_id = p.host_id AND f.alert_type IS NOT DISTINCT FROM p.alert_type
GROUP BY 1, 2
