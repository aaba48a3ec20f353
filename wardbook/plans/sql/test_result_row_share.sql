-- test_result_row_share: composed after _gate.sql (CTEs dim, tagged, clean)
, counts AS (
  SELECT admission_type, CASE WHEN test_result IN ('Normal', 'Abnormal', 'Inconclusive') THEN test_result ELSE 'Other' END AS test_result, count(*) AS n FROM clean GROUP BY ALL
)
SELECT admission_type, test_result, n * CAST(100 AS DOUBLE) / sum(n) OVER (PARTITION BY admission_type) AS pct_of_type
FROM counts
