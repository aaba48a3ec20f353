-- billing_iqr_by_insurer: composed after _gate.sql (CTEs dim, tagged, clean)
, v AS (SELECT insurance_provider, billing_amount FROM clean WHERE billing_is_valid = 1),
quartiles AS (
  SELECT insurance_provider, quantile_cont(billing_amount, 0.25) AS q1, quantile_cont(billing_amount, 0.75) AS q3, count(*) AS n
  FROM v GROUP BY insurance_provider
), fences AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles
), outliers AS (
  SELECT f.insurance_provider, count(*) FILTER (WHERE v.billing_amount < f.lo OR v.billing_amount > f.hi) AS k
  FROM v JOIN fences f USING (insurance_provider) GROUP BY f.insurance_provider
)
SELECT f.insurance_provider, CAST(round(CAST(f.q1 AS DECIMAL(38,10)), 2) AS DOUBLE) AS q1, CAST(round(CAST(f.q3 AS DECIMAL(38,10)), 2) AS DOUBLE) AS q3, CAST(round(CAST(f.iqr AS DECIMAL(38,10)), 2) AS DOUBLE) AS iqr,
       CAST(round(CAST(f.lo AS DECIMAL(38,10)), 2) AS DOUBLE) AS lower_bound, CAST(round(CAST(f.hi AS DECIMAL(38,10)), 2) AS DOUBLE) AS upper_bound,
       CAST(f.n AS BIGINT) AS valid_billing_count, CAST(coalesce(o.k, 0) AS BIGINT) AS outlier_count,
       CASE WHEN coalesce(f.n, 0) = 0 THEN 0.0 ELSE CAST(round(CAST((coalesce(o.k, 0)) * CAST(100 AS DOUBLE) / f.n AS DECIMAL(38,10)), 2) AS DOUBLE) END AS outlier_percentage
FROM fences f JOIN outliers o USING (insurance_provider)
