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
),
bad AS (
    SELECT file_name, sum(len(list_filter([cells[6], cells[7], cells[21], cells[22]], lambda x: x IS NOT NULL AND coalesce(try_strptime(x, '%Y-%m-%d %H:%M:%S'), try_strptime(x, '%m/%d/%Y %H:%M'), try_strptime(x, '%m/%d/%Y %I:%M %p')) IS NULL))) AS n
    FROM classified WHERE accepted AND kind = 'hours' AND NOT is_blank AND NOT is_repeated GROUP BY file_name
), counts AS (
    SELECT file_name, count(*) FILTER (WHERE NOT is_blank AND NOT is_repeated) AS data_rows,
           count(*) FILTER (WHERE is_blank) AS blank_rows, count(*) FILTER (WHERE is_repeated) AS repeated_headers
    FROM classified GROUP BY file_name
)
SELECT f.file_name, f.kind, f.header_cells,
       coalesce((f.kind = 'hours' AND f.header_cells = 26) OR (f.kind = 'active' AND f.header_cells = 14), false) AS accepted,
       coalesce(c.data_rows, 0) AS data_rows, coalesce(c.blank_rows, 0) AS blank_rows,
       coalesce(c.repeated_headers, 0) AS repeated_headers, CAST(coalesce(b.n, 0) AS BIGINT) AS bad_timestamps
FROM files f LEFT JOIN counts c ON c.file_name = f.file_name LEFT JOIN bad b ON b.file_name = f.file_name
