-- unknown_condition_check: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT DISTINCT t_condition AS condition_name
FROM tagged
WHERE reason IS NULL AND t_condition NOT IN (SELECT condition_name FROM condition_catalog)
