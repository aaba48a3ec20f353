-- condition_dimension: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT condition_id, condition_name, condition_category FROM dim
