WITH m AS (
    SELECT DISTINCT as_of, CAST(date_trunc('month', as_of) - INTERVAL 1 MONTH AS DATE) AS month_start FROM audit_runs WHERE cadence = 'monthly'
), sats AS (
    SELECT as_of, month_start, CAST(unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY)) AS DATE) AS d FROM m
)
SELECT as_of, CAST(d - INTERVAL 6 DAY AS DATE) AS week_start, month_start, d AS week_end,
       strftime(CAST(d - INTERVAL 6 DAY AS DATE), '%Y-%m-%d') || ' to ' || strftime(CAST(d - INTERVAL 6 DAY AS DATE) + INTERVAL 6 DAY, '%Y-%m-%d') AS week_label
FROM sats WHERE dayofweek(d) = 6
