-- above_average_billing_summary: composed after _gate.sql (CTEs dim, tagged, clean)
, v AS (SELECT billing_amount FROM clean WHERE billing_is_valid = 1),
stats AS (
  SELECT avg(billing_amount) AS mean, count(*) AS n,
         count(*) FILTER (WHERE billing_amount > (SELECT avg(billing_amount) FROM v)) AS above
  FROM v
)
SELECT CAST(round(CAST(mean AS DECIMAL(38,10)), 2) AS DOUBLE) AS overall_avg_billing, CAST(n AS BIGINT) AS valid_billing_count,
       CAST(above AS BIGINT) AS above_average_count, CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE CAST(round(CAST((above) * CAST(100 AS DOUBLE) / n AS DECIMAL(38,10)), 2) AS DOUBLE) END AS above_average_pct
FROM stats
