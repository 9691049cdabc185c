-- Open tickets at the end of each local day per severity (checked day by day).
WITH ranked_versions AS (
    SELECT
        *,
        ROW_NUMBER() OVER (
            PARTITION BY ticket_id
            ORDER BY
                updated_at_utc DESC NULLS LAST,
                (ticket_id IS NULL)::INT + (created_at_utc IS NULL)::INT + (updated_at_utc IS NULL)::INT
                    + (host_id IS NULL)::INT + (alert_type IS NULL)::INT + (severity IS NULL)::INT
                    + (status IS NULL)::INT + (duration_min IS NULL)::INT ASC,
                host_id ASC NULLS LAST,
                alert_type ASC NULLS LAST,
                severity ASC NULLS LAST,
                status ASC NULLS LAST,
                duration_min ASC NULLS LAST
        ) AS rn
    FROM alert_ticket
    WHERE ticket_id IS NOT NULL
),
current_state AS (
    SELECT ticket_id, created_at_utc, updated_at_utc, host_id, alert_type, severity, status, duration_min
    FROM ranked_versions
    WHERE rn = 1
),
per_ticket AS (
    SELECT t.ticket_id,
        MIN(CAST(t.created_at_utc + INTERVAL 8 HOUR AS DATE)) AS open_date,
        MIN(CASE WHEN t.status = 'resolved' THEN CAST(t.updated_at_utc + INTERVAL 8 HOUR AS DATE) END) AS close_date
    FROM alert_ticket t WHERE t.ticket_id IS NOT NULL GROUP BY 1
),
tickets AS (SELECT p.*, c.severity FROM per_ticket p JOIN current_state c USING (ticket_id)),
days AS (
    SELECT CAST(unnest(generate_series(
        (SELECT MIN(open_date) FROM tickets),
        (SELECT MAX(CAST(updated_at_utc + INTERVAL 8 HOUR AS DATE)) FROM alert_ticket WHERE ticket_id IS NOT NULL),
        INTERVAL 1 DAY)) AS DATE) AS stat_date
)
SELECT d.stat_date, t.severity, COUNT(*) AS open_cnt
FROM days d JOIN tickets t ON t.open_date <= d.stat_date AND (t.close_date IS NULL OR t.close_date > d.stat_date)
GROUP BY 1, 2
