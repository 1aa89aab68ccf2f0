SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, start_ts,
       arg_max(row_id, (updated_ts, row_id)) AS row_id,
       arg_max({'e': end_ts}, (updated_ts, row_id)).e AS end_ts,
       arg_max({'w': work_type}, (updated_ts, row_id)).w AS work_type,
       arg_max({'v': in_violation}, (updated_ts, row_id)).v AS in_violation,
       max(updated_ts) AS updated_ts, count(*) AS versions
FROM shift_log WHERE email IS NOT NULL AND start_ts IS NOT NULL GROUP BY 1, 2
