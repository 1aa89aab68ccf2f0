WITH r AS (
    SELECT run_id, as_of, CAST(as_of - CAST(dayofweek(as_of) AS INTEGER) - 7 AS DATE) AS week_start,
           CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS month_start,
           CASE dayofweek(as_of) WHEN 1 THEN CAST(as_of - 4 AS DATE) WHEN 4 THEN CAST(as_of - 3 AS DATE) ELSE as_of END AS history_date
    FROM audit_runs
)
SELECT run_id, as_of, week_start, CAST(week_start + 6 AS DATE) AS week_end,
       strftime(week_start, '%m/%d/%Y') || '-' || strftime(CAST(week_start + 6 AS DATE), '%m/%d/%Y') AS week_label,
       month_start, last_day(month_start) AS month_end, strftime(month_start, '%m_%Y') AS month_stamp,
       history_date, strftime(history_date, '%m_%d_%Y') AS history_stamp
FROM r
