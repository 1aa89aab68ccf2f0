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
), weeks AS (SELECT unnest([DATE '2024-10-27', DATE '2024-11-03', DATE '2024-11-10', DATE '2024-11-17', DATE '2024-11-24']) AS week_start)
SELECT p.email, w.week_start, strftime(w.week_start, '%Y-%m-%d') || ' to ' || strftime(w.week_start + INTERVAL 6 DAY, '%Y-%m-%d') AS week_label
FROM (SELECT DISTINCT email FROM people) p, weeks w
WHERE NOT EXISTS (SELECT 1 FROM month_shifts s WHERE s.email = p.email AND s.week_start = w.week_start)
