WITH week_shifts AS (
    SELECT row_id, lower(email) AS email, person, program, lower(admin_email) AS admin_email,
           work_type, start_ts, end_ts, in_violation, rules_violated,
           coalesce(work_type = 'ResQ Working', false) AS is_resq,
           coalesce(lower(regexp_replace(in_violation, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'y'), false) AS is_flag
    FROM shift_log
    WHERE email IS NOT NULL AND start_ts >= TIMESTAMP '2024-11-10 00:00:00' AND start_ts <= TIMESTAMP '2024-11-16 23:59:00'
),
per_shift AS (SELECT email, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) ELSE [] END AS days FROM week_shifts)
SELECT email, DATE '2024-11-10' AS week_start, CAST(len(list_distinct(flatten(list(days)))) AS BIGINT) AS days_worked
FROM per_shift GROUP BY email HAVING len(list_distinct(flatten(list(days)))) < 5
