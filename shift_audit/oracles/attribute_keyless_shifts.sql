WITH RECURSIVE rows_ AS (
    SELECT [CASE WHEN lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) <> '' THEN '0' || lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) END,
            CASE WHEN regexp_replace(npi, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN '1' || regexp_replace(npi, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END] AS nodes FROM shift_log
    UNION ALL
    SELECT [CASE WHEN lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) <> '' THEN '0' || lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) END,
            CASE WHEN regexp_replace(npi, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' THEN '1' || regexp_replace(npi, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END,
            CASE WHEN person_id <> '' THEN '2' || person_id END] FROM roster
), edges AS (
    SELECT DISTINCT list_min(list_filter(nodes, lambda x: x IS NOT NULL)) AS a, unnest(list_filter(nodes, lambda x: x IS NOT NULL)) AS b
    FROM rows_ WHERE len(list_filter(nodes, lambda x: x IS NOT NULL)) > 0
), both_ AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(node, label) AS (
    SELECT a, a FROM both_
    UNION
    SELECT r.node, b.b FROM reach r JOIN both_ b ON b.a = r.label
), labels AS (SELECT node, min(label) AS label FROM reach GROUP BY node)
SELECT s.row_id, regexp_replace(s.npi, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS npi, CASE WHEN substr(l.label, 1, 1) = '0' THEN substr(l.label, 2) END AS identity
FROM shift_log s LEFT JOIN labels l ON l.node = '1' || regexp_replace(s.npi, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')
WHERE (s.email IS NULL OR regexp_replace(s.email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '') AND regexp_replace(s.npi, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') IS NOT NULL
