SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, count(*) AS shifts, min(start_ts) AS first_start, max(start_ts) AS last_start,
       coalesce(list_sort(list_distinct(list(regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) FILTER (WHERE program IS NOT NULL))), []) AS programs
FROM shift_log WHERE email IS NOT NULL
  AND lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) NOT IN (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) FROM roster WHERE email IS NOT NULL)
GROUP BY 1
