-- demographic_breakdowns_3bin: composed after _gate.sql (CTEs dim, tagged, clean)
, bands AS (
  SELECT CASE WHEN age < 18 THEN 'Pediatric (0-17)' WHEN age <= 64 THEN 'Adult (18-64)' ELSE 'Senior (65+)' END AS age_group,
         count(*) AS n
  FROM clean GROUP BY ALL
)
SELECT age_group, CAST(n AS BIGINT) AS encounter_count, CASE WHEN coalesce(sum(n) OVER (), 0) = 0 THEN 0.0 ELSE CAST(round(CAST((n) * CAST(100 AS DOUBLE) / sum(n) OVER () AS DECIMAL(38,10)), 2) AS DOUBLE) END AS percentage_share
FROM bands
