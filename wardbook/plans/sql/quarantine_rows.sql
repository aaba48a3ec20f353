-- quarantine_rows: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT source_file, line_no, reason, received_at,
       raw_age AS age, raw_gender AS gender, raw_blood_type AS blood_type,
       raw_medical_condition AS medical_condition, raw_date_of_admission AS date_of_admission,
       raw_hospital AS hospital, raw_insurance_provider AS insurance_provider,
       raw_billing_amount AS billing_amount, raw_admission_type AS admission_type,
       raw_discharge_date AS discharge_date, raw_test_results AS test_results
FROM tagged WHERE reason IS NOT NULL
