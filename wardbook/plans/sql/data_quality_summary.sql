-- data_quality_summary: composed after _gate.sql (CTEs dim, tagged, clean)
, counts AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE billing_is_valid = 1) AS valid,
         count(*) FILTER (WHERE billing_is_valid = 0) AS invalid
  FROM clean
)
SELECT CAST(total AS BIGINT) AS total_encounters, CAST(valid AS BIGINT) AS valid_billing_rows,
       CAST(invalid AS BIGINT) AS invalid_billing_rows, CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE CAST(round(CAST((invalid) * CAST(100 AS DOUBLE) / total AS DECIMAL(38,10)), 2) AS DOUBLE) END AS invalid_billing_percentage
FROM counts
