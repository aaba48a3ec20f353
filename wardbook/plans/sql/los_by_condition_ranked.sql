-- los_by_condition_ranked: composed after _gate.sql (CTEs dim, tagged, clean)
, per_condition AS (
  SELECT condition_name, condition_category, avg(length_of_stay_days) AS m, count(*) AS n
  FROM clean GROUP BY ALL
)
SELECT condition_name, condition_category,
       CAST(round(CAST(m AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_length_of_stay,
       CAST(n AS BIGINT) AS encounter_count,
       CAST(rank() OVER (ORDER BY CAST(round(CAST(m AS DECIMAL(38,10)), 2) AS DOUBLE) DESC) AS INTEGER) AS stay_rank
FROM per_condition
WHERE m IS NOT NULL
ORDER BY avg_length_of_stay DESC, condition_name
