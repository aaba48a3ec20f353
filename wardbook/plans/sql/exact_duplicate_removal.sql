-- exact_duplicate_removal: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT age, gender, blood_type, condition_id, hospital_name, insurance_provider, admission_date,
       discharge_date, length_of_stay_days, admission_type, billing_amount, billing_is_valid, test_result,
       CAST(count(*) AS BIGINT) AS copies
FROM clean GROUP BY ALL
