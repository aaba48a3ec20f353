-- kpi_coverage_years: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT min(admission_date) AS min_admission_date, max(admission_date) AS max_admission_date,
       (max(admission_date) - min(admission_date)) / 365.25 AS span_years
FROM clean
