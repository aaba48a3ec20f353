-- daily_inpatient_census: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT CAST(d.day AS DATE) AS census_date,
       (SELECT count(*) FROM clean WHERE admission_date = d.day) AS admissions,
       (SELECT count(*) FROM clean WHERE discharge_date = d.day) AS discharges,
       (SELECT count(*) FROM clean WHERE admission_date <= d.day AND discharge_date > d.day) AS census
FROM (SELECT unnest(generate_series((SELECT min(admission_date) FROM clean), (SELECT max(discharge_date) FROM clean), INTERVAL 1 DAY)) AS day) d
