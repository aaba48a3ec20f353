-- los_by_condition: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT condition_name, condition_category, CAST(round(CAST(avg(length_of_stay_days) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_length_of_stay,
       CAST(count(*) AS BIGINT) AS encounter_count
FROM clean GROUP BY ALL
