-- null_audit: composed after _gate.sql (CTEs dim, tagged, clean)
, enc AS (SELECT row_number() OVER () AS encounter_id, * FROM clean)
SELECT 'encounter_id' AS column_name, CAST(count(*) FILTER (WHERE encounter_id IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'source_file' AS column_name, CAST(count(*) FILTER (WHERE source_file IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'line_no' AS column_name, CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'age' AS column_name, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'blood_type' AS column_name, CAST(count(*) FILTER (WHERE blood_type IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'condition_id' AS column_name, CAST(count(*) FILTER (WHERE condition_id IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'hospital_name' AS column_name, CAST(count(*) FILTER (WHERE hospital_name IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'insurance_provider' AS column_name, CAST(count(*) FILTER (WHERE insurance_provider IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'admission_date' AS column_name, CAST(count(*) FILTER (WHERE admission_date IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'discharge_date' AS column_name, CAST(count(*) FILTER (WHERE discharge_date IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'length_of_stay_days' AS column_name, CAST(count(*) FILTER (WHERE length_of_stay_days IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'admission_type' AS column_name, CAST(count(*) FILTER (WHERE admission_type IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'billing_amount' AS column_name, CAST(count(*) FILTER (WHERE billing_amount IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'billing_is_valid' AS column_name, CAST(count(*) FILTER (WHERE billing_is_valid IS NULL) AS BIGINT) AS null_count FROM enc
UNION ALL
SELECT 'test_result' AS column_name, CAST(count(*) FILTER (WHERE test_result IS NULL) AS BIGINT) AS null_count FROM enc
