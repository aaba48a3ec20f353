-- demographic_breakdowns: composed after _gate.sql (CTEs dim, tagged, clean)
, long AS (
  SELECT 'age_group' AS dimension, CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 34 THEN '18-34'
            WHEN age BETWEEN 35 AND 49 THEN '35-49' WHEN age BETWEEN 50 AND 64 THEN '50-64'
            WHEN age >= 65 THEN '65+' END AS value, count(*) AS n FROM clean GROUP BY ALL
  UNION ALL
  SELECT 'gender', gender, count(*) FROM clean GROUP BY ALL
  UNION ALL
  SELECT 'blood_type', blood_type, count(*) FROM clean GROUP BY ALL
)
SELECT dimension, value, CAST(n AS BIGINT) AS encounter_count,
       CASE WHEN coalesce(sum(n) OVER (PARTITION BY dimension), 0) = 0 THEN 0.0 ELSE CAST(round(CAST((n) * CAST(100 AS DOUBLE) / sum(n) OVER (PARTITION BY dimension) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS percentage_share
FROM long
