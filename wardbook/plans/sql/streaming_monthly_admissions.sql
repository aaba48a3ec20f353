-- streaming_monthly_admissions: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT strftime(admission_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS encounter_count
FROM clean GROUP BY ALL
