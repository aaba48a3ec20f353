-- enriched_encounters: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT source_file, line_no, age, gender, blood_type, condition_name, condition_category,
       hospital_name, insurance_provider, admission_date, discharge_date, length_of_stay_days,
       admission_type, billing_amount, billing_is_valid, test_result
FROM clean
