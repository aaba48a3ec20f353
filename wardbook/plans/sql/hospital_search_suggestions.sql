-- hospital_search_suggestions: composed after _gate.sql (CTEs dim, tagged, clean)
, names AS (
  SELECT hospital_name, lower(hospital_name) AS low, count(*) AS encounter_count FROM clean WHERE hospital_name <> '' GROUP BY ALL
), typed AS (SELECT *, unnest(range(1, length(low) + 1)) AS n FROM names)
SELECT substr(low, 1, n) AS typed_text,
       CAST(row_number() OVER (PARTITION BY substr(low, 1, n) ORDER BY encounter_count DESC, hospital_name) AS INTEGER) AS position,
       hospital_name, encounter_count
FROM typed QUALIFY position <= 10
