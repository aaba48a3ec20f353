-- billing_histogram: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT CAST(10000 * floor(billing_amount / 10000) AS BIGINT) AS bin_start,
       CAST(10000 * floor(billing_amount / 10000) + 10000 AS BIGINT) AS bin_end,
       CAST(count(*) AS BIGINT) AS encounter_count
FROM clean WHERE billing_is_valid = 1 GROUP BY ALL
