-- above_average_billing_rows: composed after _gate.sql (CTEs dim, tagged, clean)
, v AS (SELECT * FROM clean WHERE billing_is_valid = 1)
SELECT source_file, line_no, age, gender, condition_name, hospital_name, insurance_provider,
       admission_date, admission_type, CAST(round(CAST(v.billing_amount AS DECIMAL(38,10)), 2) AS DOUBLE) AS billing_amount
FROM v
WHERE v.billing_amount > (SELECT avg(billing_amount) FROM v)
ORDER BY v.billing_amount DESC, v.received_at, v.source_file, v.line_no
LIMIT 100
