-- Raw landing of metric_export: every row unchanged.
SELECT * FROM metric_export
