-- los_weighted_mean_spread: composed after _gate.sql (CTEs dim, tagged, clean)
, per_condition AS (
  SELECT CAST(round(CAST(avg(length_of_stay_days) AS DECIMAL(38,10)), 2) AS DOUBLE) AS m, count(*) AS n FROM clean GROUP BY condition_name, condition_category
)
SELECT CAST(round(CAST(sum(m * n) / sum(n) AS DECIMAL(38,10)), 2) AS DOUBLE) AS weighted_avg_los, CAST(round(CAST(max(m) - min(m) AS DECIMAL(38,10)), 2) AS DOUBLE) AS spread_days
FROM per_condition
