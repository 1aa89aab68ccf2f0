WITH used AS (
    SELECT regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS program, 1 AS r, 0 AS s FROM roster WHERE program IS NOT NULL
    UNION ALL SELECT regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 0, 1 FROM shift_log WHERE program IS NOT NULL
)
SELECT program, CAST(sum(r) AS BIGINT) AS roster_rows, CAST(sum(s) AS BIGINT) AS shift_rows FROM used
WHERE lower(program) NOT IN (SELECT lower(regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) FROM program_directory WHERE program IS NOT NULL)
GROUP BY program
