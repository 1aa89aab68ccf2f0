WITH raw AS (
    SELECT email AS raw, 1 AS s, 0 AS r FROM shift_log WHERE email IS NOT NULL
    UNION ALL SELECT email, 0, 1 FROM roster WHERE email IS NOT NULL
)
SELECT lower(regexp_replace(raw, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS key, list_sort(list_distinct(list(raw))) AS spellings, count(DISTINCT raw) AS n_spellings,
       CAST(sum(s) AS BIGINT) AS shift_rows, CAST(sum(r) AS BIGINT) AS roster_rows
FROM raw GROUP BY 1 HAVING count(DISTINCT raw) >= 2
