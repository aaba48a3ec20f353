-- billing_iqr_outlier_rows: composed after _gate.sql (CTEs dim, tagged, clean)
, v AS (SELECT * FROM clean WHERE billing_is_valid = 1),
quartiles AS (SELECT quantile_cont(billing_amount, 0.25) AS q1, quantile_cont(billing_amount, 0.75) AS q3 FROM v),
fences AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles)
SELECT source_file, line_no, age, gender, condition_name, hospital_name, insurance_provider,
       admission_date, admission_type, CAST(round(CAST(v.billing_amount AS DECIMAL(38,10)), 2) AS DOUBLE) AS billing_amount
FROM v CROSS JOIN fences f
WHERE v.billing_amount < f.lo OR v.billing_amount > f.hi
ORDER BY v.billing_amount DESC, v.received_at, v.source_file, v.line_no
