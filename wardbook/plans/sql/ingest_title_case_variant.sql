-- ingest_title_case_variant: composed after _gate_title_case.sql (CTEs dim, tagged, clean)
SELECT CAST(row_number() OVER (ORDER BY received_at, source_file, line_no) AS BIGINT) AS encounter_id,
       source_file, line_no, age, gender, blood_type, condition_id, hospital_name, insurance_provider,
       admission_date, discharge_date, length_of_stay_days, admission_type, billing_amount, billing_is_valid, test_result
FROM clean
