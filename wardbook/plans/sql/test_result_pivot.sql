-- test_result_pivot: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT admission_type,
       CAST(count(*) FILTER (WHERE test_result = 'Normal') AS BIGINT) AS normal_count,
       CAST(count(*) FILTER (WHERE test_result = 'Abnormal') AS BIGINT) AS abnormal_count,
       CAST(count(*) FILTER (WHERE test_result = 'Inconclusive') AS BIGINT) AS inconclusive_count,
       CAST(count(*) AS BIGINT) AS total_count
FROM clean GROUP BY admission_type
