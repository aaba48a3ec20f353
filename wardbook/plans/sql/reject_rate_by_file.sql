-- reject_rate_by_file: composed after _gate.sql (CTEs dim, tagged, clean)
, per_file AS (
  SELECT source_file, min(received_at) AS received_at, count(*) AS lines,
         count(*) FILTER (WHERE reason IS NULL) AS kept,
         count(*) FILTER (WHERE reason = 'structural') AS structural,
         count(*) FILTER (WHERE reason = 'constraint') AS "constraint",
         count(*) FILTER (WHERE reason = 'date_order') AS date_order,
         count(*) FILTER (WHERE reason = 'los') AS los,
         count(*) FILTER (WHERE reason IS NULL AND billing_d < 0) AS invalid_billing
  FROM tagged GROUP BY source_file
)
SELECT source_file, received_at, CAST(lines AS BIGINT) AS lines, CAST(kept AS BIGINT) AS kept,
       CAST(structural AS BIGINT) AS structural, CAST("constraint" AS BIGINT) AS "constraint",
       CAST(date_order AS BIGINT) AS date_order, CAST(los AS BIGINT) AS los,
       CAST(invalid_billing AS BIGINT) AS invalid_billing, CASE WHEN coalesce(lines, 0) = 0 THEN 0.0 ELSE CAST(round(CAST((lines - kept) * CAST(100 AS DOUBLE) / lines AS DECIMAL(38,10)), 2) AS DOUBLE) END AS reject_pct
FROM per_file
