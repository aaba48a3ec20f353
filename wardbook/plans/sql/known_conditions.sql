-- known_conditions: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT condition_name FROM dim ORDER BY condition_name
