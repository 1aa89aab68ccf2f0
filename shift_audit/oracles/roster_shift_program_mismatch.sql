WITH cur AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, arg_max({'p': regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')}, row_id).p AS roster_program
    FROM roster WHERE (status IS NULL OR status <> 'Chief Resident') AND email IS NOT NULL GROUP BY 1
), s AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS shift_program, count(*) AS shifts FROM shift_log
    WHERE email IS NOT NULL AND program IS NOT NULL GROUP BY 1, 2
)
SELECT s.email, s.shift_program, c.roster_program, s.shifts FROM s JOIN cur c ON c.email = s.email
WHERE c.roster_program IS NULL OR s.shift_program <> c.roster_program
