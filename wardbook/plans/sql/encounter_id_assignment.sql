-- encounter_id_assignment: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT CAST(row_number() OVER (ORDER BY received_at, source_file, line_no) AS BIGINT) AS encounter_id,
       source_file, line_no
FROM clean
