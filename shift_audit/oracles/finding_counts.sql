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
w_days AS (SELECT email, len(list_distinct(flatten(list(CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) ELSE [] END)))) AS d FROM week_shifts GROUP BY email),
month_shifts AS (
    SELECT * FROM (
        SELECT row_id, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, person, program, lower(admin_email) AS admin_email,
               work_type, start_ts, end_ts, in_violation, rules_violated, (CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER)) AS week_start,
               coalesce(contains(lower(work_type), 'resq'), false) AS is_resq,
               coalesce(lower(regexp_replace(in_violation, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'y'), false) AS is_flag
        FROM shift_log
        WHERE email IS NOT NULL AND start_ts IS NOT NULL
    ) WHERE week_start IN (DATE '2024-10-27', DATE '2024-11-03', DATE '2024-11-10', DATE '2024-11-17', DATE '2024-11-24') AND start_ts <= CAST(week_start AS TIMESTAMP) + INTERVAL 6 DAY
), m_people AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email FROM roster WHERE (status IS NULL OR status <> 'Chief Resident') AND email IS NOT NULL
), weeks AS (SELECT unnest([DATE '2024-10-27', DATE '2024-11-03', DATE '2024-11-10', DATE '2024-11-17', DATE '2024-11-24']) AS week_start),
m_days AS (SELECT email, week_start, len(list_distinct(flatten(list(CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL THEN [CAST(CAST(start_ts AS DATE) AS TIMESTAMP)] ELSE [] END)))) AS d FROM month_shifts GROUP BY email, week_start)
SELECT 'weekly' AS preset, 'resq' AS kind, (SELECT count(*) FROM week_shifts WHERE is_resq) AS findings
UNION ALL SELECT 'weekly', 'violation', (SELECT count(*) FROM week_shifts WHERE is_flag)
UNION ALL SELECT 'weekly', 'no_entry', (SELECT count(DISTINCT email) FROM people WHERE email NOT IN (SELECT email FROM week_shifts))
UNION ALL SELECT 'weekly', 'partial', (SELECT count(*) FROM w_days WHERE d < 5)
UNION ALL SELECT 'monthly', 'resq', (SELECT count(*) FROM month_shifts WHERE is_resq)
UNION ALL SELECT 'monthly', 'violation', (SELECT count(*) FROM month_shifts WHERE is_flag)
UNION ALL SELECT 'monthly', 'no_entry', (
    SELECT count(*) FROM (SELECT DISTINCT email FROM m_people) p, weeks w
    WHERE NOT EXISTS (SELECT 1 FROM month_shifts s WHERE s.email = p.email AND s.week_start = w.week_start))
UNION ALL SELECT 'monthly', 'partial', (SELECT count(*) FROM m_days WHERE d < 5)
