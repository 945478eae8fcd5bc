-- The clean settlements.
SELECT * EXCLUDE (raw, faults, place) FROM settlements
