-- billing_by_insurer: composed after _gate.sql (CTEs dim, tagged, clean)
, per_insurer AS (
  SELECT insurance_provider, count(*) AS n, sum(billing_amount) AS total, avg(billing_amount) AS mean
  FROM clean WHERE billing_is_valid = 1 GROUP BY ALL
)
SELECT insurance_provider, CAST(n AS BIGINT) AS encounter_count, CAST(round(CAST(total AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_billing,
       CAST(round(CAST(mean AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_billing, CASE WHEN coalesce(sum(total) OVER (), 0) = 0 THEN 0.0 ELSE CAST(round(CAST((total) * CAST(100 AS DOUBLE) / sum(total) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE) END AS pct_of_total_billing
FROM per_insurer
