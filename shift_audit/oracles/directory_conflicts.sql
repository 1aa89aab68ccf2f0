SELECT lower(regexp_replace(program, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS key, count(*) AS lines,
       list_sort(list_distinct(list(program))) AS variants,
       coalesce(list_sort(list_distinct(list(lower(director_email)) FILTER (WHERE director_email IS NOT NULL))), []) AS director_emails
FROM program_directory WHERE program IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
