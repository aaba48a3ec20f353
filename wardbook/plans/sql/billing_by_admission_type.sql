-- billing_by_admission_type: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT admission_type, CAST(count(*) AS BIGINT) AS encounter_count, CAST(round(CAST(avg(billing_amount) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_billing
FROM clean WHERE billing_is_valid = 1 GROUP BY admission_type
