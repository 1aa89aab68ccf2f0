SELECT row_id, 'no_start' AS reason FROM shift_log WHERE start_ts IS NULL
UNION ALL SELECT row_id, 'no_end' FROM shift_log WHERE end_ts IS NULL
UNION ALL SELECT row_id, 'end_before_start' FROM shift_log WHERE end_ts < start_ts
UNION ALL SELECT row_id, 'over_48h' FROM shift_log WHERE end_ts > start_ts + INTERVAL 48 HOUR
UNION ALL SELECT row_id, 'no_email' FROM shift_log WHERE email IS NULL OR regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = ''
