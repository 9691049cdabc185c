-- Raw landing of host_meta: every row unchanged.
SELECT * FROM host_meta
