SELECT regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS program, (CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER)) AS week_start, work_type,
       count(*) AS shifts, count(DISTINCT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))) AS trainees
FROM shift_log WHERE start_ts IS NOT NULL AND coalesce(contains(lower(work_type), 'resq'), false) GROUP BY 1, 2, 3
