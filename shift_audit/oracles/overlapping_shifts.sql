WITH s AS (
    SELECT row_id, lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, start_ts, end_ts
    FROM shift_log
    WHERE email IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts
)
SELECT a.row_id, a.email, count(*) AS overlaps,
       max(CAST(floor((epoch_us(least(a.end_ts, b.end_ts)) - epoch_us(greatest(a.start_ts, b.start_ts))) / 1000000.0) AS BIGINT)) AS overlap_seconds
FROM s a JOIN s b ON a.email = b.email AND a.row_id <> b.row_id AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
GROUP BY a.row_id, a.email
