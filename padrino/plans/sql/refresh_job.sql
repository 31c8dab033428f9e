-- The refresh job's new snapshot (alert rule).
SELECT * FROM ${refresh_participants}
