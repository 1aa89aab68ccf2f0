WITH cur AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, start_ts,
           arg_max({'row_id': row_id, 'end_ts': end_ts}, (updated_ts, row_id)) AS v
    FROM shift_log
    WHERE email IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts > start_ts
    GROUP BY 1, 2
), ordered AS (
    SELECT v.row_id AS row_id, email, start_ts,
           max(v.end_ts) OVER (PARTITION BY email ORDER BY start_ts, v.row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_end
    FROM cur
    -- a longer shift has a mistyped end
    WHERE v.end_ts - start_ts <= INTERVAL 48 HOUR
)
SELECT row_id, email, start_ts, previous_end,
       round((epoch_us(start_ts) - epoch_us(previous_end)) / 3600000000.0, 2) AS rest_hours
FROM ordered
WHERE previous_end IS NOT NULL AND previous_end <= start_ts
  AND (epoch_us(start_ts) - epoch_us(previous_end)) / 3600000000.0 < 8
