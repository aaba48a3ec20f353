-- fanout_check: composed after _gate.sql (CTEs dim, tagged, clean)
, counts AS (
  SELECT (SELECT count(*) FROM clean) AS fact_rows,
         (SELECT count(*) FROM clean c JOIN dim d ON c.condition_id = d.condition_id) AS enriched_rows,
         (SELECT count(*) FROM (SELECT condition_id FROM dim GROUP BY condition_id HAVING count(*) > 1)) AS dup,
         (SELECT count(*) FROM dim) AS dim_rows
)
SELECT CAST(fact_rows AS BIGINT) AS fact_rows, CAST(enriched_rows AS BIGINT) AS enriched_rows,
       CAST(dup AS BIGINT) AS duplicate_dimension_keys, CAST(dim_rows AS BIGINT) AS dimension_rows,
       fact_rows = enriched_rows AND dup = 0 AND dim_rows = 6 AS ok
FROM counts
