-- above_average_billing_filtered: composed after _gate.sql (CTEs dim, tagged, clean)
, v AS (SELECT * FROM clean WHERE billing_is_valid = 1 AND admission_type = 'Emergency' AND insurance_provider = 'Orrin Shield'),
stats AS (SELECT avg(billing_amount) AS mean, count(*) AS n FROM v),
above AS (SELECT v.* FROM v, stats WHERE billing_amount > mean),
top AS (SELECT * FROM above ORDER BY billing_amount DESC, received_at, source_file, line_no LIMIT 100)
SELECT source_file, line_no, age, gender, condition_name, hospital_name, insurance_provider,
       admission_date, admission_type, CAST(round(CAST(billing_amount AS DECIMAL(38,10)), 2) AS DOUBLE) AS billing_amount,
       CAST(round(CAST(mean AS DECIMAL(38,10)), 2) AS DOUBLE) AS overall_avg_billing, n AS valid_billing_count,
       (SELECT count(*) FROM above) AS above_average_count,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(round(CAST((SELECT count(*) FROM above) * CAST(100 AS DOUBLE) / n AS DECIMAL(38,10)), 2) AS DOUBLE) END AS above_average_pct
FROM stats LEFT JOIN top ON true
