WITH exec_runs AS (
    SELECT as_of, cadence, r FROM (
        SELECT as_of, cadence, arg_max({'run_id': run_id, 'allowed_programs': allowed_programs,
                                        'excluded_emails': excluded_emails, 'program_marker': program_marker},
                                       (requested_ts, run_id)) AS r
        FROM audit_runs WHERE cadence = 'weekly' GROUP BY as_of, cadence
    )
), weekly_runs AS (
    SELECT as_of, r.run_id AS run_id, r.allowed_programs AS allowed_programs, r.excluded_emails AS excluded_emails,
           r.program_marker AS program_marker, CAST(as_of - CAST(dayofweek(as_of) AS INTEGER) - 7 AS DATE) AS week_start
    FROM exec_runs WHERE cadence = 'weekly'
), bf_weeks AS (SELECT DISTINCT week_start FROM weekly_runs),
bf_shifts AS (
    SELECT * FROM (
        SELECT row_id, lower(email) AS email, person, program, lower(admin_email) AS admin_email,
               work_type, start_ts, end_ts, in_violation, rules_violated, (CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER)) AS week_start,
               coalesce(work_type = 'ResQ Working', false) AS is_resq,
               coalesce(lower(regexp_replace(in_violation, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'y'), false) AS is_flag
        FROM shift_log WHERE email IS NOT NULL AND start_ts IS NOT NULL
    ) WHERE week_start IN (SELECT week_start FROM bf_weeks)
      AND start_ts <= CAST(week_start AS TIMESTAMP) + INTERVAL 6 DAY + INTERVAL 23 HOUR + INTERVAL 59 MINUTE
), people AS (
    SELECT row_id, lower(email) AS email, first_name, last_name, program, lower(admin_email) AS admin_email
    FROM roster
    WHERE (status IS NULL OR status <> 'Chief Resident') AND email IS NOT NULL
),
named AS (SELECT *, regexp_replace(split_part(person, ',', 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS last_name, CASE WHEN strpos(person, ',') > 0 THEN regexp_replace(substr(person, strpos(person, ',') + 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS first_name FROM bf_shifts),
per_shift AS (SELECT week_start, email, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) ELSE [] END AS days FROM bf_shifts),
coverage AS (SELECT week_start, email, len(list_distinct(flatten(list(days)))) AS days FROM per_shift GROUP BY 1, 2),
shift_people AS (
    SELECT n.week_start, n.email,
           bool_or(is_resq) AS has_resq, bool_or(is_flag) AS has_flag, any_value(c.days) < 5 AS partial,
           list_sort(list_distinct(list(strftime(start_ts, '%m/%d/%Y') || ' ' || rules_violated) FILTER (WHERE is_flag AND rules_violated IS NOT NULL))) AS msgs,
           arg_min(first_name, row_id) FILTER (WHERE is_resq AND first_name IS NOT NULL) AS r_first,
           arg_min(last_name, row_id) FILTER (WHERE is_resq AND last_name IS NOT NULL) AS r_last,
           arg_min(program, row_id) FILTER (WHERE is_resq AND program IS NOT NULL) AS r_program,
           arg_min(admin_email, row_id) FILTER (WHERE is_resq AND admin_email IS NOT NULL) AS r_admin,
           arg_min(first_name, row_id) FILTER (WHERE is_flag AND first_name IS NOT NULL) AS f_first,
           arg_min(last_name, row_id) FILTER (WHERE is_flag AND last_name IS NOT NULL) AS f_last,
           arg_min(program, row_id) FILTER (WHERE is_flag AND program IS NOT NULL) AS f_program,
           arg_min(admin_email, row_id) FILTER (WHERE is_flag AND admin_email IS NOT NULL) AS f_admin,
           arg_min({'first_name': first_name, 'last_name': last_name, 'program': program, 'admin_email': admin_email}, row_id) AS first_shift
    FROM named n JOIN coverage c ON c.email = n.email AND c.week_start = n.week_start
    GROUP BY n.week_start, n.email
),
roster_first AS (
    SELECT email,
           arg_min(first_name, row_id) FILTER (WHERE first_name IS NOT NULL) AS first_name,
           arg_min(last_name, row_id) FILTER (WHERE last_name IS NOT NULL) AS last_name,
           arg_min(program, row_id) FILTER (WHERE program IS NOT NULL) AS program,
           arg_min(admin_email, row_id) FILTER (WHERE admin_email IS NOT NULL) AS admin_email
    FROM people GROUP BY email
),
findings AS (
    SELECT week_start, email,
           coalesce(r_first, CASE WHEN partial THEN first_shift.first_name END, f_first) AS first_name,
           coalesce(r_last, CASE WHEN partial THEN first_shift.last_name END, f_last) AS last_name,
           coalesce(r_program, CASE WHEN partial THEN first_shift.program END, f_program) AS program,
           coalesce(r_admin, CASE WHEN partial THEN first_shift.admin_email END, f_admin) AS admin_email,
           CASE WHEN has_resq THEN 'Yes' END AS resq,
           CASE WHEN partial THEN strftime(week_start, '%m/%d/%Y') || '-' || strftime(CAST(week_start + INTERVAL 6 DAY AS DATE), '%m/%d/%Y') END AS missing_weeks,
           CASE WHEN has_flag THEN coalesce(array_to_string(msgs, ', '), '') END AS violations
    FROM shift_people WHERE has_resq OR has_flag OR partial
    UNION ALL
    SELECT w.week_start, r.email, r.first_name, r.last_name, r.program, r.admin_email, NULL, strftime(w.week_start, '%m/%d/%Y') || '-' || strftime(CAST(w.week_start + INTERVAL 6 DAY AS DATE), '%m/%d/%Y'), NULL
    FROM roster_first r, bf_weeks w
    WHERE NOT EXISTS (SELECT 1 FROM bf_shifts s WHERE s.email = r.email AND s.week_start = w.week_start)
),
weekly_backfill AS (
    SELECT f.week_start, f.email, f.first_name, f.last_name, f.admin_email, f.program, f.resq, f.missing_weeks, f.violations,
           d.director_first_name, d.director_last_name, d.director_email
    FROM findings f LEFT JOIN program_directory d
      ON lower(d.admin_email) IS NOT DISTINCT FROM f.admin_email AND d.program IS NOT DISTINCT FROM f.program
),
weekly_details AS (
    SELECT r.run_id, b.* EXCLUDE (week_start)
    FROM weekly_backfill b JOIN weekly_runs r ON r.week_start = b.week_start
    WHERE (r.program_marker IS NULL OR coalesce(contains(b.program, r.program_marker), false))
      AND (r.excluded_emails IS NULL OR NOT coalesce(list_contains(r.excluded_emails, b.email), false))
      AND (r.allowed_programs IS NULL OR coalesce(list_contains(r.allowed_programs, b.program), false))
),
ordered AS (SELECT as_of, run_id, lag(run_id) OVER (ORDER BY as_of) AS previous_run_id FROM weekly_runs),
links AS (
    SELECT CASE dayofweek(as_of) WHEN 1 THEN CAST(as_of - 4 AS DATE) WHEN 4 THEN CAST(as_of - 3 AS DATE) ELSE as_of END AS history_date,
           previous_run_id, as_of
    FROM ordered WHERE previous_run_id IS NOT NULL
),
kept AS (SELECT history_date, arg_max(previous_run_id, as_of) AS run_id FROM links GROUP BY history_date)
SELECT k.history_date, d.* EXCLUDE (run_id) FROM weekly_details d JOIN kept k ON k.run_id = d.run_id
