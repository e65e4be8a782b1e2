-- The typed CSV extracts take the place of the raw tables in the ordinary refresh.
WITH raw_users AS (SELECT * EXCLUDE (record_id) FROM read_users_csv),
raw_trips AS (SELECT * EXCLUDE (record_id), 1 AS extract_no FROM read_trips_csv),
raw_passes AS (SELECT * EXCLUDE (record_id) FROM read_passes_csv),
raw_feedback AS (SELECT * EXCLUDE (record_id) FROM read_feedback_csv)
SELECT * FROM ({{refresh_snapshot}})
