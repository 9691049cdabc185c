-- Status moves between consecutive distinct ticket versions.
WITH steps AS (SELECT DISTINCT ticket_id, updated_at_utc, status FROM alert_ticket WHERE ticket_id IS NOT NULL),
pairs AS (
    SELECT ticket_id, status AS from_status,
        LEAD(status) OVER w AS to_status, LEAD(1) OVER w AS has_next
    FROM steps
    WINDOW w AS (PARTITION BY ticket_id ORDER BY updated_at_utc ASC NULLS LAST, status ASC NULLS LAST)
)
SELECT from_status, to_status, COUNT(*) AS transition_cnt, COUNT(DISTINCT ticket_id) AS ticket_cnt
FROM pairs WHERE has_next IS NOT NULL GROUP BY 1, 2
