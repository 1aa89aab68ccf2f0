WITH latest AS (
    SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS email, start_ts,
           arg_max(struct_pack(e := end_ts, p := program), struct_pack(u := updated_ts, r := row_id)) AS v
    FROM shift_log WHERE email IS NOT NULL AND start_ts IS NOT NULL GROUP BY 1, 2
), s AS (
    SELECT email, start_ts, v.e AS end_ts, regexp_replace(v.p, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS program FROM latest
    WHERE email <> '' AND v.e > start_ts AND v.e <= start_ts + INTERVAL 48 HOUR
), marks AS (
    SELECT program, start_ts AS ts FROM s UNION SELECT program, end_ts FROM s
), spans AS (
    SELECT program, ts AS from_ts, lead(ts) OVER (PARTITION BY program ORDER BY ts) AS to_ts FROM marks
), counted AS (
    SELECT m.program, m.from_ts, m.to_ts, count(DISTINCT s.email) AS trainees
    FROM spans m LEFT JOIN s ON s.program IS NOT DISTINCT FROM m.program AND s.start_ts < m.to_ts AND s.end_ts > m.from_ts
    WHERE m.to_ts IS NOT NULL GROUP BY 1, 2, 3
), changed AS (
    SELECT *, coalesce(trainees <> lag(trainees) OVER (PARTITION BY program ORDER BY from_ts), true) AS new FROM counted
), numbered AS (
    SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY program ORDER BY from_ts) AS stretch FROM changed
)
SELECT program, min(from_ts) AS from_ts, max(to_ts) AS to_ts, any_value(trainees) AS trainees
FROM numbered GROUP BY program, stretch
