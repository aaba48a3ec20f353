-- filter_cube_counts: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT admission_date, condition_name, admission_type, insurance_provider, gender,
       CAST(count(*) AS BIGINT) AS encounter_count,
       CAST(sum(length_of_stay_days) AS BIGINT) AS los_sum,
       CAST(count(*) FILTER (WHERE billing_is_valid = 1) AS BIGINT) AS valid_billing_count,
       coalesce(sum(billing_amount) FILTER (WHERE billing_is_valid = 1), 0.0) AS valid_billing_sum,
       CAST(count(*) FILTER (WHERE billing_is_valid = 0) AS BIGINT) AS invalid_billing_count
FROM clean GROUP BY ALL
