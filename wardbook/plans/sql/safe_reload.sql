-- safe_reload: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT attempt, attempt = 1 AS accepted, condition_id, condition_name, count(*) AS encounter_count
FROM clean, (VALUES (1), (2)) attempts(attempt) GROUP BY ALL
