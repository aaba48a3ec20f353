-- table_counts: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT 'encounters' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean
UNION ALL SELECT 'ref_medical_condition', count(*) FROM dim
UNION ALL SELECT 'quarantine', count(*) FROM tagged WHERE reason IS NOT NULL
