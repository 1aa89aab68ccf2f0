WITH trimmed_dir AS (SELECT *, regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS tprogram FROM program_directory WHERE program IS NOT NULL),
contacts AS (
    SELECT tprogram AS program, lower(tprogram) AS program_key,
           arg_min({'director_first_name': director_first_name, 'director_last_name': director_last_name,
                     'director_email': director_email,
                     'admin_first_name': CASE WHEN strpos(coalesce(coordinator, ''), ',') > 0 THEN regexp_replace(substr(coordinator, strpos(coordinator, ',') + 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') ELSE '' END,
                     'admin_last_name': regexp_replace(split_part(coalesce(coordinator, ''), ',', 1), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
                     'admin_email': lower(admin_email)}, row_id) AS c
    FROM trimmed_dir GROUP BY tprogram
)
SELECT program, program_key, c.director_first_name AS director_first_name, c.director_last_name AS director_last_name,
       c.director_email AS director_email, c.admin_first_name AS admin_first_name, c.admin_last_name AS admin_last_name,
       c.admin_email AS admin_email FROM contacts
