-- test_result_counts: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT admission_type, CASE WHEN test_result IN ('Normal', 'Abnormal', 'Inconclusive') THEN test_result ELSE 'Other' END AS test_result, CAST(count(*) AS BIGINT) AS encounter_count
FROM clean 
GROUP BY ALL
