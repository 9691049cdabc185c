-- Gaps in each monitoring item's history longer than twice the item's median sampling interval.
WITH points AS (SELECT DISTINCT itemid, clock FROM zbx_history),
ordered AS (SELECT itemid, LAG(clock) OVER (PARTITION BY itemid ORDER BY clock) AS prev, clock FROM points),
gaps AS (SELECT itemid, prev, clock, clock - prev AS gap_s FROM ordered WHERE prev IS NOT NULL),
usual AS (SELECT itemid, quantile_cont(CAST(gap_s AS DOUBLE), 0.5) AS usual_s FROM gaps GROUP BY itemid)
SELECT g.itemid, i.host_id, i.key_, make_timestamp(g.prev * 1000000) AS gap_start,
    make_timestamp(g.clock * 1000000) AS gap_end, g.gap_s, u.usual_s
FROM gaps g
JOIN usual u USING (itemid)
LEFT JOIN zbx_items i ON g.itemid = i.itemid
WHERE g.gap_s > 2 * u.usual_s
