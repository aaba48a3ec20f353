-- result_metadata: composed after _gate.sql (CTEs dim, tagged, clean)
, counts AS (
  SELECT 'kpi' AS result_name, (SELECT count(*) FROM clean) AS row_count
  UNION ALL SELECT 'trend', (SELECT count(DISTINCT strftime(admission_date, '%Y-%m')) FROM clean)
  UNION ALL SELECT 'top_hospitals', (SELECT least(count(DISTINCT hospital_name), 10) FROM clean)
  UNION ALL SELECT 'conditions', (SELECT count(DISTINCT condition_name) FROM clean)
  UNION ALL SELECT 'demographics', (SELECT count(*) FROM clean)
  UNION ALL SELECT 'billing', (SELECT count(*) FROM clean WHERE billing_is_valid = 1)
  UNION ALL SELECT 'test_results', (SELECT count(*) FROM (SELECT DISTINCT admission_type,
        CASE WHEN test_result IN ('Normal', 'Abnormal', 'Inconclusive') THEN test_result ELSE 'Other' END FROM clean))
)
SELECT result_name, CAST(row_count AS BIGINT) AS row_count, row_count = 0 AS is_empty FROM counts
