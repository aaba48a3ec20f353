-- demographic_crosstab: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 34 THEN '18-34'
            WHEN age BETWEEN 35 AND 49 THEN '35-49' WHEN age BETWEEN 50 AND 64 THEN '50-64'
            WHEN age >= 65 THEN '65+' END AS age_group, gender, blood_type, CAST(count(*) AS BIGINT) AS encounter_count
FROM clean 
GROUP BY ALL
