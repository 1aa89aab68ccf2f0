WITH exec_runs AS (
    SELECT as_of, cadence, r FROM (
        SELECT as_of, cadence, arg_max({'run_id': run_id, 'allowed_programs': allowed_programs,
                                        'excluded_emails': excluded_emails, 'program_marker': program_marker},
                                       (requested_ts, run_id)) AS r
        FROM audit_runs GROUP BY as_of, cadence
    )
), monthly_runs AS (
    SELECT as_of, r.run_id AS run_id, r.allowed_programs AS allowed_programs,
           CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS month_start
    FROM exec_runs WHERE cadence = 'monthly'
),
mb_weeks AS (
    SELECT DISTINCT CAST(d - INTERVAL 6 DAY AS DATE) AS week_start, month_start FROM (
        SELECT month_start, CAST(unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS d
        FROM (SELECT DISTINCT month_start FROM monthly_runs)
    ) WHERE dayofweek(d) = 6
),
month_shifts AS (
    SELECT s.*, w.month_start FROM (
        SELECT row_id, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, person, program, lower(admin_email) AS admin_email,
               work_type, start_ts, end_ts, in_violation, rules_violated, (CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER)) AS week_start,
               coalesce(contains(lower(work_type), 'resq'), false) AS is_resq,
               coalesce(lower(regexp_replace(in_violation, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'y'), false) AS is_flag
        FROM shift_log WHERE email IS NOT NULL AND start_ts IS NOT NULL
    ) s JOIN mb_weeks w ON w.week_start = s.week_start
    WHERE s.start_ts <= CAST(s.week_start AS TIMESTAMP) + INTERVAL 6 DAY
), people AS (
    SELECT row_id, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, first_name, last_name, program, lower(admin_email) AS admin_email
    FROM roster
    WHERE (status IS NULL OR status <> 'Chief Resident') AND email IS NOT NULL
),
per_shift AS (SELECT month_start, email, week_start, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL THEN [CAST(CAST(start_ts AS DATE) AS TIMESTAMP)] ELSE [] END AS days FROM month_shifts),
partial AS (SELECT month_start, email, week_start FROM per_shift GROUP BY 1, 2, 3
            HAVING len(list_distinct(flatten(list(days)))) < 5),
no_entry AS (
    SELECT w.month_start, p.email, w.week_start FROM (SELECT DISTINCT email FROM people) p, mb_weeks w
    WHERE NOT EXISTS (SELECT 1 FROM month_shifts s WHERE s.email = p.email AND s.week_start = w.week_start)
),
missing AS (SELECT * FROM partial UNION SELECT * FROM no_entry),
offences AS (
    SELECT month_start, email, week_start, row_id, CASE WHEN is_resq THEN 0 ELSE 1 END AS prio, is_resq, is_flag,
           regexp_replace(strftime(start_ts, '%m/%d/%Y') || ' ' || coalesce(rules_violated, 'nan'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS message,
           {'first_name': CASE WHEN strpos(person, ',') > 0 THEN regexp_replace(substr(person, strpos(person, ',') + 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END, 'last_name': regexp_replace(split_part(person, ',', 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'program': program, 'admin_email': admin_email} AS ident
    FROM month_shifts WHERE is_resq OR is_flag
),
keys AS (SELECT month_start, email FROM offences UNION SELECT month_start, email FROM missing),
roster_last AS (
    SELECT email, arg_max({'first_name': first_name, 'last_name': last_name, 'program': program, 'admin_email': admin_email}, row_id) AS ident
    FROM people GROUP BY email
),
first_offence AS (SELECT month_start, email, arg_min(ident, (week_start, prio, row_id)) AS ident FROM offences GROUP BY 1, 2),
resq AS (SELECT month_start, email, 'Yes' AS resq FROM offences WHERE is_resq GROUP BY 1, 2),
viol AS (SELECT month_start, email, array_to_string(list_sort(list_distinct(list(message))), ', ') AS violations
         FROM offences WHERE is_flag GROUP BY 1, 2),
miss AS (SELECT month_start, email, array_to_string(list_sort(list_distinct(list(strftime(week_start, '%Y-%m-%d') || ' to ' || strftime(week_start + INTERVAL 6 DAY, '%Y-%m-%d')))), ', ') AS missing_weeks
         FROM missing GROUP BY 1, 2),
findings AS (
    SELECT k.month_start, k.email, coalesce(r.ident, o.ident) AS ident, x.resq, v.violations, m.missing_weeks
    FROM keys k LEFT JOIN roster_last r ON r.email = k.email
    LEFT JOIN first_offence o ON o.email = k.email AND o.month_start = k.month_start
    LEFT JOIN resq x ON x.email = k.email AND x.month_start = k.month_start
    LEFT JOIN viol v ON v.email = k.email AND v.month_start = k.month_start
    LEFT JOIN miss m ON m.email = k.email AND m.month_start = k.month_start
), trimmed_dir AS (SELECT *, regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS tprogram FROM program_directory WHERE program IS NOT NULL),
contacts AS (
    SELECT tprogram AS program, lower(tprogram) AS program_key,
           arg_min({'director_first_name': director_first_name, 'director_last_name': director_last_name,
                     'director_email': director_email,
                     'admin_first_name': CASE WHEN strpos(coalesce(coordinator, ''), ',') > 0 THEN regexp_replace(substr(coordinator, strpos(coordinator, ',') + 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') ELSE '' END,
                     'admin_last_name': regexp_replace(split_part(coalesce(coordinator, ''), ',', 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
                     'admin_email': lower(admin_email)}, row_id) AS c
    FROM trimmed_dir GROUP BY tprogram
),
monthly_backfill AS (
    SELECT mr.run_id, f.month_start, f.email, f.ident.first_name AS first_name, f.ident.last_name AS last_name,
           regexp_replace(f.ident.program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS program, f.ident.admin_email AS admin_email, f.resq, f.violations, f.missing_weeks,
           k.program AS directory_program, k.c.director_first_name AS director_first_name,
           k.c.director_last_name AS director_last_name, k.c.director_email AS director_email,
           k.c.admin_first_name AS admin_first_name, k.c.admin_last_name AS admin_last_name,
           k.c.admin_email AS directory_admin_email
    FROM findings f JOIN monthly_runs mr ON mr.month_start = f.month_start
    LEFT JOIN contacts k ON k.program_key = lower(regexp_replace(f.ident.program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
    WHERE mr.allowed_programs IS NULL OR coalesce(list_contains(mr.allowed_programs, f.ident.program), false)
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
), w_people AS (
    SELECT row_id, lower(email) AS email, first_name, last_name, program, lower(admin_email) AS admin_email
    FROM roster
    WHERE (status IS NULL OR status <> 'Chief Resident') AND email IS NOT NULL
),
named AS (SELECT *, regexp_replace(split_part(person, ',', 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS last_name, CASE WHEN strpos(person, ',') > 0 THEN regexp_replace(substr(person, strpos(person, ',') + 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS first_name FROM bf_shifts),
w_per_shift AS (SELECT week_start, email, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) ELSE [] END AS days FROM bf_shifts),
coverage AS (SELECT week_start, email, len(list_distinct(flatten(list(days)))) AS days FROM w_per_shift GROUP BY 1, 2),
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
    FROM w_people GROUP BY email
),
w_findings AS (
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
    FROM w_findings f LEFT JOIN program_directory d
      ON lower(d.admin_email) IS NOT DISTINCT FROM f.admin_email AND d.program IS NOT DISTINCT FROM f.program
),
weekly_details AS (
    SELECT r.run_id, b.* EXCLUDE (week_start)
    FROM weekly_backfill b JOIN weekly_runs r ON r.week_start = b.week_start
    WHERE (r.program_marker IS NULL OR coalesce(contains(b.program, r.program_marker), false))
      AND (r.excluded_emails IS NULL OR NOT coalesce(list_contains(r.excluded_emails, b.email), false))
      AND (r.allowed_programs IS NULL OR coalesce(list_contains(r.allowed_programs, b.program), false))
),
details AS (SELECT run_id, program FROM weekly_details UNION ALL SELECT run_id, program FROM monthly_backfill),
counts AS (SELECT run_id, program, count(*) AS n FROM details GROUP BY 1, 2),
per_run AS (
    SELECT run_id, CAST(sum(n) AS BIGINT) AS detail_rows,
           string_agg(coalesce(program, '(none)') || ' → ' || CAST(n AS VARCHAR) || ' trainees', chr(10) ORDER BY program IS NULL, program) AS summary
    FROM counts GROUP BY run_id
),
bounds AS (
    SELECT e.r.run_id AS run_id, e.as_of, e.cadence,
           CASE WHEN e.cadence = 'weekly' THEN CAST(e.as_of - CAST(dayofweek(e.as_of) AS INTEGER) - 7 AS DATE)
                ELSE (SELECT min(week_start) FROM mb_weeks w WHERE w.month_start = CAST(date_trunc('month', e.as_of) - INTERVAL 1 MONTH AS DATE)) END AS period_start,
           CASE WHEN e.cadence = 'weekly' THEN CAST(e.as_of - CAST(dayofweek(e.as_of) AS INTEGER) - 1 AS DATE)
                ELSE (SELECT CAST(max(week_start) + INTERVAL 6 DAY AS DATE) FROM mb_weeks w WHERE w.month_start = CAST(date_trunc('month', e.as_of) - INTERVAL 1 MONTH AS DATE)) END AS period_end
    FROM exec_runs e
)
SELECT b.run_id, b.as_of, b.cadence, b.period_start, b.period_end, coalesce(p.detail_rows, 0) AS detail_rows, coalesce(p.summary, '') AS summary
FROM bounds b LEFT JOIN per_run p ON p.run_id = b.run_id
