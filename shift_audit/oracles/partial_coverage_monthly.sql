WITH month_shifts AS (
    SELECT * FROM (
        SELECT row_id, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, person, program, lower(admin_email) AS admin_email,
               work_type, start_ts, end_ts, in_violation, rules_violated, (CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER)) AS week_start,
               coalesce(contains(lower(work_type), 'resq'), false) AS is_resq,
               coalesce(lower(regexp_replace(in_violation, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'y'), false) AS is_flag
        FROM shift_log
        WHERE email IS NOT NULL AND start_ts IS NOT NULL
    ) WHERE week_start IN (DATE '2024-10-27', DATE '2024-11-03', DATE '2024-11-10', DATE '2024-11-17', DATE '2024-11-24') AND start_ts <= CAST(week_start AS TIMESTAMP) + INTERVAL 6 DAY
),
per_shift AS (SELECT email, week_start, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL THEN [CAST(CAST(start_ts AS DATE) AS TIMESTAMP)] ELSE [] END AS days FROM month_shifts)
SELECT email, week_start, strftime(week_start, '%Y-%m-%d') || ' to ' || strftime(week_start + INTERVAL 6 DAY, '%Y-%m-%d') AS week_label,
       CAST(len(list_distinct(flatten(list(days)))) AS BIGINT) AS days_worked
FROM per_shift GROUP BY email, week_start HAVING len(list_distinct(flatten(list(days)))) < 5
