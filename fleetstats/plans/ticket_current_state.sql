-- Current row per ticket: latest version, ties by fewest NULLs then smallest values.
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
)
SELECT * FROM current_state
