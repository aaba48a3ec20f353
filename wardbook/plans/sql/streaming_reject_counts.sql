-- streaming_reject_counts: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date,
       coalesce(reason, 'kept') AS outcome, CAST(count(*) AS BIGINT) AS line_count
FROM tagged GROUP BY ALL
