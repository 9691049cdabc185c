-- Deliveries, redeliveries and shipping lag per collector and local day.
WITH l AS (
    SELECT struct_extract(agent, 'hostname') AS agent_hostname, struct_extract("log", 'path') AS p,
        struct_extract("log", 'offset') AS o, shipped_at,
        try_strptime(regexp_extract(message, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS ev
    FROM shipped_logs
),
lagged AS (SELECT *, (epoch_us(shipped_at) - epoch_us(ev)) / 1e6 AS lag FROM l)
SELECT agent_hostname, CAST(shipped_at + INTERVAL 8 HOUR AS DATE) AS ship_date, COUNT(*) AS delivered_cnt,
    COUNT(DISTINCT (p, o)) AS line_cnt, COUNT(*) - COUNT(DISTINCT (p, o)) AS redelivered_cnt,
    MAX(lag) AS max_lag_s, COUNT(*) FILTER (WHERE lag > 300) AS late_cnt
FROM lagged
GROUP BY 1, 2
