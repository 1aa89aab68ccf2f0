SELECT min(row_id) AS first_row_id, count(*) AS copies, list_sort(list(row_id)) AS row_ids
FROM shift_log GROUP BY npi, person, status, program, work_type, start_ts, end_ts, hours_worked, rotation, rotation_start, rotation_end, source, resident_approved, admin_approved, location, in_violation, source_violations, rules_violated, comment, comment_by, updated_ts, logged_ts, admin_email, email, coordinator, director HAVING count(*) >= 2
