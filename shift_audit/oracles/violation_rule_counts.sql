SELECT regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS program, CAST(date_trunc('month', start_ts) AS DATE) AS month_start,
       regexp_replace(rules_violated, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS rule, count(*) AS shifts, count(DISTINCT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))) AS trainees
FROM shift_log WHERE start_ts IS NOT NULL AND coalesce(lower(regexp_replace(in_violation, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('yes', 'y'), false) GROUP BY 1, 2, 3
