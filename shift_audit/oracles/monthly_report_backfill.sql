WITH mb_weeks AS (
    SELECT week_start, CAST(date_trunc('month', week_start + INTERVAL 6 DAY) AS DATE) AS month_start
    FROM (SELECT unnest([DATE '2024-09-29', DATE '2024-10-06', DATE '2024-10-13', DATE '2024-10-20', DATE '2024-10-27', DATE '2024-11-03', DATE '2024-11-10', DATE '2024-11-17', DATE '2024-11-24', DATE '2024-12-01', DATE '2024-12-08', DATE '2024-12-15', DATE '2024-12-22']) AS week_start)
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
    SELECT f.month_start, f.email, f.ident.first_name AS first_name, f.ident.last_name AS last_name,
           regexp_replace(f.ident.program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS program, f.ident.admin_email AS admin_email, f.resq, f.violations, f.missing_weeks,
           k.program AS directory_program, k.c.director_first_name AS director_first_name,
           k.c.director_last_name AS director_last_name, k.c.director_email AS director_email,
           k.c.admin_first_name AS admin_first_name, k.c.admin_last_name AS admin_last_name,
           k.c.admin_email AS directory_admin_email
    FROM findings f LEFT JOIN contacts k ON k.program_key = lower(regexp_replace(f.ident.program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
)
SELECT * FROM monthly_backfill
