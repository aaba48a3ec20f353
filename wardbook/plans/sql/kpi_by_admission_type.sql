-- kpi_by_admission_type: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT admission_type, CAST(count(*) AS BIGINT) AS total_encounters,
       CAST(round(CAST(avg(length_of_stay_days) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_los_days,
       CAST(round(CAST(avg(CASE WHEN billing_is_valid = 1 THEN billing_amount END) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_billing_amount,
       min(admission_date) AS min_admission_date,
       max(admission_date) AS max_admission_date,
       CAST(count(*) FILTER (WHERE billing_is_valid = 0) AS BIGINT) AS invalid_billing_count
FROM clean
GROUP BY admission_type
