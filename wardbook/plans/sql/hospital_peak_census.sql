-- hospital_peak_census: composed after _gate.sql (CTEs dim, tagged, clean)
, stays AS (
  SELECT hospital_name, CAST(unnest(generate_series(admission_date, discharge_date - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM clean
), per_day AS (SELECT hospital_name, day, count(*) AS census FROM stays GROUP BY ALL)
SELECT hospital_name, max(census) AS peak_census, arg_min(day, (-census, day)) AS first_peak_date
FROM per_day GROUP BY hospital_name
