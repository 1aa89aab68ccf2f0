WITH files AS (
    SELECT f.file_name,
           CASE WHEN starts_with(f.file_name, 'hours_') THEN 'hours' WHEN starts_with(f.file_name, 'active_') THEN 'active' ELSE 'unknown' END AS kind,
           h.cells AS header, CAST(len(h.cells) AS INTEGER) AS header_cells
    FROM (SELECT DISTINCT file_name FROM export_cells) f
    LEFT JOIN (SELECT file_name, cells FROM export_cells WHERE sheet_row = 1) h ON h.file_name = f.file_name
), classified AS (
    SELECT c.file_name, c.sheet_row, c.cells, f.kind, f.header_cells,
           coalesce((f.kind = 'hours' AND f.header_cells = 26) OR (f.kind = 'active' AND f.header_cells = 14), false) AS accepted,
           len(list_filter(c.cells, lambda x: x IS NOT NULL)) = 0 AS is_blank,
           coalesce(c.cells IS NOT DISTINCT FROM f.header, false) AS is_repeated
    FROM export_cells c JOIN files f ON f.file_name = c.file_name WHERE c.sheet_row > 1
)
SELECT file_name, sheet_row, cells[1] AS person_id, cells[2] AS last_name, cells[3] AS first_name, cells[4] AS middle_name, cells[5] AS npi, cells[6] AS email, cells[7] AS department, cells[8] AS program, cells[9] AS director, cells[10] AS status, CAST(coalesce(try_strptime(cells[11], '%m/%d/%Y'), try_strptime(cells[11], '%Y-%m-%d')) AS DATE) AS program_start, CAST(coalesce(try_strptime(cells[12], '%m/%d/%Y'), try_strptime(cells[12], '%Y-%m-%d')) AS DATE) AS program_end, cells[13] AS admin_email, cells[14] AS coordinator
FROM classified WHERE kind = 'active' AND accepted AND NOT is_blank AND NOT is_repeated
