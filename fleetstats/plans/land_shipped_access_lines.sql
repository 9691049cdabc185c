-- Shipped lines parsed into request rows, one per named line.
WITH lines AS (
    SELECT struct_extract(agent, 'hostname') AS agent_hostname, struct_extract("log", 'path') AS log_path,
        struct_extract("log", 'offset') AS log_offset, arg_min(message, shipped_at) AS message
    FROM shipped_logs GROUP BY 1, 2, 3
),
parsed AS (
    SELECT *,
        regexp_matches(message, '^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)( |$)') AS ok,
        try_strptime(regexp_extract(message, '^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)( |$)', 2), '%d/%b/%Y:%H:%M:%S %z') AS ev
    FROM lines
)
SELECT agent_hostname, log_path, log_offset,
    regexp_extract(message, '^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)( |$)', 1) AS remote_addr,
    strftime(ev AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS timestamp_utc,
    regexp_extract(message, '^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)( |$)', 3) AS method,
    regexp_extract(message, '^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)( |$)', 4) AS url,
    regexp_extract(message, '^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)( |$)', 7) AS bytes,
    CAST(regexp_extract(message, '^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)( |$)', 6) AS BIGINT) AS status
FROM parsed
WHERE ok AND ev IS NOT NULL
