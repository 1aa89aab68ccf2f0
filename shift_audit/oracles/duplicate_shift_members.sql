WITH grouped AS (
  SELECT row_id,
         min(row_id) OVER g AS first_row_id,
         count(*) OVER g AS copies
  FROM shift_log
  WINDOW g AS (PARTITION BY npi, person, status, program, work_type, start_ts, end_ts, hours_worked, rotation, rotation_start, rotation_end, source, resident_approved, admin_approved, location, in_violation, source_violations, rules_violated, comment, comment_by, updated_ts, logged_ts, admin_email, email, coordinator, director)
)
SELECT first_row_id, row_id, copies FROM grouped WHERE copies >= 2
