-- One sample per host, metric and time; the largest non-NULL value wins.
SELECT hostid, itemid, clock_utc, MAX(value) AS value FROM metric_export GROUP BY 1, 2, 3
