-- Raw landing of access_log: every row unchanged.
SELECT * FROM access_log
