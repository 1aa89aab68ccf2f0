SELECT email, r.row_id AS row_id, r.person_id AS person_id, r.first_name AS first_name, r.last_name AS last_name,
       r.program AS program, r.admin_email AS admin_email, r.status AS status, lines
FROM (
    SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email,
           arg_max({'row_id': row_id, 'person_id': person_id, 'first_name': first_name, 'last_name': last_name,
                     'program': program, 'admin_email': lower(admin_email), 'status': status}, row_id) AS r,
           count(*) AS lines
    FROM roster WHERE (status IS NULL OR status <> 'Chief Resident') AND email IS NOT NULL
    GROUP BY 1
)
