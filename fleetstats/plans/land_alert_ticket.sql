-- Raw landing of alert_ticket: every row unchanged.
SELECT * FROM alert_ticket
