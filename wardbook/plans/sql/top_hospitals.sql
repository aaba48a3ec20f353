-- top_hospitals: composed after _gate.sql (CTEs dim, tagged, clean)
, counts AS (
  SELECT hospital_name, count(*) AS n FROM clean  GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (ORDER BY n DESC) AS hospital_rank,
         row_number() OVER (ORDER BY n DESC, hospital_name) AS rn
  FROM counts
)
SELECT hospital_name, CAST(n AS BIGINT) AS encounter_count, CAST(hospital_rank AS INTEGER) AS hospital_rank
FROM ranked WHERE rn <= 10
