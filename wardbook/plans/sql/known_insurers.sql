-- known_insurers: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT DISTINCT insurance_provider FROM clean ORDER BY insurance_provider
