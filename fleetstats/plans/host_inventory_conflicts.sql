-- Hosts listed with differing rows in the inventory.
WITH rows_per_host AS (SELECT host_id, COUNT(*) AS row_cnt FROM host_meta GROUP BY host_id),
versions AS (SELECT host_id, COUNT(*) AS version_cnt FROM (SELECT DISTINCT * FROM host_meta) GROUP BY host_id),
centres AS (
    SELECT host_id, list_sort(list(DISTINCT datacenter) FILTER (WHERE datacenter IS NOT NULL)) AS datacenters
    FROM host_meta GROUP BY host_id
)
SELECT r.host_id, r.row_cnt, v.version_cnt, COALESCE(c.datacenters, []) AS datacenters
FROM rows_per_host r JOIN versions v USING (host_id) JOIN centres c USING (host_id)
WHERE v.version_cnt >= 2
