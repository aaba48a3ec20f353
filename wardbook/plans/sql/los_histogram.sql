-- los_histogram: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT CAST(5 * floor(length_of_stay_days / 5) AS INTEGER) AS bin_start,
       CAST(5 * floor(length_of_stay_days / 5) + 5 AS INTEGER) AS bin_end,
       CAST(count(*) AS BIGINT) AS encounter_count
FROM clean GROUP BY ALL
