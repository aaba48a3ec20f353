-- hospital_name_variants: composed after _gate.sql (CTEs dim, tagged, clean)
, names AS (
  SELECT hospital_name, regexp_replace(lower(hospital_name), '[ \t\r\n]+', ' ', 'g') AS facility, count(*) AS encounter_count FROM clean GROUP BY ALL
)
SELECT hospital_name, encounter_count,
       first_value(hospital_name) OVER (PARTITION BY facility ORDER BY encounter_count DESC, hospital_name) AS preferred_name,
       CAST(sum(encounter_count) OVER (PARTITION BY facility) AS BIGINT) AS facility_count
FROM names QUALIFY count(*) OVER (PARTITION BY facility) > 1
