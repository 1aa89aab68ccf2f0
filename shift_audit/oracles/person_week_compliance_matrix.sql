WITH cur AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, arg_max({'p': program}, row_id).p AS program
    FROM roster WHERE (status IS NULL OR status <> 'Chief Resident') AND email IS NOT NULL GROUP BY 1
), weeks AS (SELECT unnest([DATE '2024-09-29', DATE '2024-10-06', DATE '2024-10-13', DATE '2024-10-20', DATE '2024-10-27', DATE '2024-11-03', DATE '2024-11-10', DATE '2024-11-17', DATE '2024-11-24', DATE '2024-12-01', DATE '2024-12-08', DATE '2024-12-15', DATE '2024-12-22']) AS week_start),
s AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, (CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER)) AS week_start, CASE WHEN start_ts IS NOT NULL AND end_ts IS NOT NULL AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE) THEN generate_series(CAST(start_ts AS DATE), CAST(end_ts AS DATE), INTERVAL 1 DAY) ELSE [] END AS days,
           coalesce(lower(regexp_replace(in_violation, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'y'), false) AS flagged, coalesce(contains(lower(work_type), 'resq'), false) AS resq
    FROM shift_log WHERE email IS NOT NULL AND start_ts IS NOT NULL
),
per AS (
    SELECT email, week_start, CAST(len(list_distinct(flatten(list(days)))) AS BIGINT) AS days_worked, count(*) AS shifts,
           count(*) FILTER (WHERE flagged) AS flagged_shifts, count(*) FILTER (WHERE resq) AS resq_shifts
    FROM s WHERE week_start IN (SELECT week_start FROM weeks) GROUP BY 1, 2
),
keys AS (SELECT email, week_start FROM cur, weeks UNION SELECT email, week_start FROM per),
matrix AS (
    SELECT k.email, k.week_start, k.email IN (SELECT email FROM cur) AS on_roster,
           coalesce(p.days_worked, 0) AS days_worked,
           CASE WHEN coalesce(p.shifts, 0) = 0 THEN 'no_entry' WHEN p.days_worked < 5 THEN 'partial' ELSE 'complete' END AS status,
           coalesce(p.flagged_shifts, 0) AS flagged_shifts, coalesce(p.resq_shifts, 0) AS resq_shifts
    FROM keys k LEFT JOIN per p ON p.email = k.email AND p.week_start = k.week_start
)
SELECT * FROM matrix
