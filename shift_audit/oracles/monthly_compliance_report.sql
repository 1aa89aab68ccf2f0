WITH month_shifts AS (
    SELECT * FROM (
        SELECT row_id, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, person, program, lower(admin_email) AS admin_email,
               work_type, start_ts, end_ts, in_violation, rules_violated, (CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER)) AS week_start,
               coalesce(contains(lower(work_type), 'resq'), false) AS is_resq,
               coalesce(lower(regexp_replace(in_violation, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'y'), false) AS is_flag
        FROM shift_log
        WHERE email IS NOT NULL AND start_ts IS NOT NULL
    ) WHERE week_start IN (DATE '2024-10-27', DATE '2024-11-03', DATE '2024-11-10', DATE '2024-11-17', DATE '2024-11-24') AND start_ts <= CAST(week_start AS TIMESTAMP) + INTERVAL 6 DAY
), people AS (
    SELECT row_id, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, first_name, last_name, program, lower(admin_email) AS admin_email
    FROM roster
    WHERE (status IS NULL OR status <> 'Chief Resident') AND email IS NOT NULL
), weeks AS (SELECT unnest([DATE '2024-10-27', DATE '2024-11-03', DATE '2024-11-10', DATE '2024-11-17', DATE '2024-11-24']) AS week_start),
per_shift AS (SELECT email, week_start, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL THEN [CAST(CAST(start_ts AS DATE) AS TIMESTAMP)] ELSE [] END AS days FROM month_shifts),
partial AS (SELECT email, week_start FROM per_shift GROUP BY email, week_start
            HAVING len(list_distinct(flatten(list(days)))) < 5),
no_entry AS (
    SELECT p.email, w.week_start FROM (SELECT DISTINCT email FROM people) p, weeks w
    WHERE NOT EXISTS (SELECT 1 FROM month_shifts s WHERE s.email = p.email AND s.week_start = w.week_start)
),
missing AS (SELECT email, week_start FROM partial UNION SELECT email, week_start FROM no_entry),
offences AS (
    SELECT email, week_start, row_id, CASE WHEN is_resq THEN 0 ELSE 1 END AS prio, is_resq, is_flag,
           regexp_replace(strftime(start_ts, '%m/%d/%Y') || ' ' || coalesce(rules_violated, 'nan'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS message,
           {'first_name': CASE WHEN strpos(person, ',') > 0 THEN regexp_replace(substr(person, strpos(person, ',') + 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END, 'last_name': regexp_replace(split_part(person, ',', 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 'program': program, 'admin_email': admin_email} AS ident
    FROM month_shifts WHERE is_resq OR is_flag
),
emails AS (SELECT email FROM offences UNION SELECT email FROM missing),
roster_last AS (
    SELECT email, arg_max({'first_name': first_name, 'last_name': last_name, 'program': program, 'admin_email': admin_email}, row_id) AS ident
    FROM people GROUP BY email
),
first_offence AS (SELECT email, arg_min(ident, (week_start, prio, row_id)) AS ident FROM offences GROUP BY email),
findings AS (
    SELECT e.email,
           coalesce(r.ident, o.ident) AS ident,
           (SELECT CASE WHEN bool_or(is_resq) THEN 'Yes' END FROM offences x WHERE x.email = e.email) AS resq,
           (SELECT array_to_string(list_sort(list_distinct(list(message))), ', ') FROM offences x WHERE x.email = e.email AND x.is_flag) AS violations,
           (SELECT array_to_string(list_sort(list_distinct(list(strftime(m.week_start, '%Y-%m-%d') || ' to ' || strftime(m.week_start + INTERVAL 6 DAY, '%Y-%m-%d')))), ', ') FROM missing m WHERE m.email = e.email) AS missing_weeks
    FROM emails e LEFT JOIN roster_last r ON r.email = e.email LEFT JOIN first_offence o ON o.email = e.email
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
report AS (
    SELECT f.email, f.ident.first_name AS first_name, f.ident.last_name AS last_name, regexp_replace(f.ident.program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS program,
           f.ident.admin_email AS admin_email, f.resq, f.violations, f.missing_weeks,
           k.program AS directory_program, k.c.director_first_name AS director_first_name,
           k.c.director_last_name AS director_last_name, k.c.director_email AS director_email,
           k.c.admin_first_name AS admin_first_name, k.c.admin_last_name AS admin_last_name,
           k.c.admin_email AS directory_admin_email
    FROM findings f LEFT JOIN contacts k ON k.program_key = lower(regexp_replace(f.ident.program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
)
SELECT * FROM report
