-- condition_distribution: composed after _gate.sql (CTEs dim, tagged, clean)
, per_condition AS (
  SELECT condition_name, condition_category, count(*) AS n FROM clean GROUP BY ALL
)
SELECT condition_name, condition_category, CAST(n AS BIGINT) AS encounter_count,
       CASE WHEN coalesce(sum(n) OVER (), 0) = 0 THEN 0.0 ELSE CAST(round(CAST((n) * CAST(100 AS DOUBLE) / sum(n) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE) END AS percentage_share
FROM per_condition
