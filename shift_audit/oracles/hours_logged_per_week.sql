SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, (CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER)) AS week_start, count(*) AS shifts,
       sum(CASE WHEN end_ts >= start_ts THEN epoch_us(end_ts) - epoch_us(start_ts) END) / 3600000000.0 AS timed_hours,
       sum(hours_worked) AS reported_hours
FROM shift_log WHERE email IS NOT NULL AND start_ts IS NOT NULL GROUP BY 1, 2
