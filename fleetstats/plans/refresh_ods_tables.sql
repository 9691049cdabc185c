-- Row count of each refreshed raw table.
SELECT 'ods_host_meta' AS table_name, COUNT(*) AS row_cnt FROM host_meta
UNION ALL SELECT 'ods_zabbix_metric', COUNT(*) FROM metric_export
UNION ALL SELECT 'ods_nginx_log', COUNT(*) FROM access_log
UNION ALL SELECT 'ods_alert_ticket', COUNT(*) FROM alert_ticket
