-- fk_orphans: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT condition_id) AS BIGINT) AS orphan_ids
FROM clean
WHERE condition_id IS NULL OR condition_id NOT IN (SELECT condition_id FROM dim)
