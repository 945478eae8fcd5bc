-- The clean settlements of the latest date that has any.
SELECT * EXCLUDE (raw, faults, place) FROM settlements WHERE reference_date = (FROM latest_day)
