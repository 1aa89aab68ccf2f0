WITH s AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, (CAST(start_ts AS DATE) - CAST(dayofweek(start_ts) AS INTEGER)) AS week_start, logged_ts FROM shift_log
    WHERE email IS NOT NULL AND start_ts IS NOT NULL
), t AS (SELECT *, CAST(week_start + INTERVAL 8 DAY AS TIMESTAMP) AS due FROM s)
SELECT email, week_start, count(*) AS shifts, count(*) FILTER (WHERE logged_ts >= due) AS late_shifts,
       max(CAST(floor((epoch_us(logged_ts) - epoch_us(due)) / 86400000000.0) AS BIGINT)) FILTER (WHERE logged_ts >= due) AS max_lag_days
FROM t GROUP BY email, week_start HAVING count(*) FILTER (WHERE logged_ts >= due) > 0
