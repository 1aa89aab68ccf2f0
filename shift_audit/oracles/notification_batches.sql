WITH week_shifts AS (
    SELECT row_id, lower(email) AS email, person, program, lower(admin_email) AS admin_email,
           work_type, start_ts, end_ts, in_violation, rules_violated,
           coalesce(work_type = 'ResQ Working', false) AS is_resq,
           coalesce(lower(regexp_replace(in_violation, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'y'), false) AS is_flag
    FROM shift_log
    WHERE email IS NOT NULL AND start_ts >= TIMESTAMP '2024-11-10 00:00:00' AND start_ts <= TIMESTAMP '2024-11-16 23:59:00'
), people AS (
    SELECT row_id, lower(email) AS email, first_name, last_name, program, lower(admin_email) AS admin_email
    FROM roster
    WHERE (status IS NULL OR status <> 'Chief Resident') AND email IS NOT NULL
),
named AS (SELECT *, regexp_replace(split_part(person, ',', 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS last_name, CASE WHEN strpos(person, ',') > 0 THEN regexp_replace(substr(person, strpos(person, ',') + 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS first_name FROM week_shifts),
per_shift AS (SELECT email, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) ELSE [] END AS days FROM week_shifts),
coverage AS (SELECT email, len(list_distinct(flatten(list(days)))) AS days FROM per_shift GROUP BY email),
shift_people AS (
    SELECT n.email,
           bool_or(is_resq) AS has_resq, bool_or(is_flag) AS has_flag,
           any_value(c.days) < 5 AS partial,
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
    FROM named n JOIN coverage c ON c.email = n.email
    GROUP BY n.email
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
    SELECT email,
           coalesce(r_first, CASE WHEN partial THEN first_shift.first_name END, f_first) AS first_name,
           coalesce(r_last, CASE WHEN partial THEN first_shift.last_name END, f_last) AS last_name,
           coalesce(r_program, CASE WHEN partial THEN first_shift.program END, f_program) AS program,
           coalesce(r_admin, CASE WHEN partial THEN first_shift.admin_email END, f_admin) AS admin_email,
           CASE WHEN has_resq THEN 'Yes' END AS resq,
           CASE WHEN partial THEN '11/10/2024-11/16/2024' END AS missing_weeks,
           CASE WHEN has_flag THEN coalesce(array_to_string(msgs, ', '), '') END AS violations
    FROM shift_people WHERE has_resq OR has_flag OR partial
    UNION ALL
    SELECT r.email, r.first_name, r.last_name, r.program, r.admin_email, NULL, '11/10/2024-11/16/2024', NULL
    FROM roster_first r WHERE r.email NOT IN (SELECT email FROM week_shifts)
),
report AS (
    SELECT f.email, f.first_name, f.last_name, f.admin_email, f.program, f.resq, f.missing_weeks, f.violations,
           d.director_first_name, d.director_last_name, d.director_email
    FROM findings f LEFT JOIN program_directory d
      ON lower(d.admin_email) IS NOT DISTINCT FROM f.admin_email AND d.program IS NOT DISTINCT FROM f.program
    WHERE contains(f.program, 'ACGME')
),
pairs AS (
    SELECT email, lower(regexp_replace(director_email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS contact, 'director' AS role FROM report
    UNION ALL SELECT email, lower(regexp_replace(admin_email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), 'coordinator' FROM report
)
SELECT contact, role, list_sort(list_distinct(list(email))) AS trainees, count(DISTINCT email) AS n_trainees
FROM pairs WHERE contact IS NOT NULL AND contact <> '' GROUP BY contact, role
