-- late_arrival_profile: composed after _gate.sql (CTEs dim, tagged, clean)
, lines AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(adm_ts / 86400) AS INTEGER) AS DATE) AS day, received_at AS arrived, reason
  FROM tagged WHERE adm_ts IS NOT NULL
), counted AS (
  SELECT strftime(day, '%Y-%m') AS admission_month,
         CAST((year(arrived) - year(day)) * 12 + month(arrived) - month(day) AS INTEGER) AS months_late,
         count(*) AS line_count, count(*) FILTER (WHERE reason IS NULL) AS encounter_count
  FROM lines GROUP BY ALL
)
SELECT *, coalesce(CAST(sum(encounter_count) OVER (PARTITION BY admission_month ORDER BY months_late) AS DOUBLE) * 100
       / nullif(sum(encounter_count) OVER (PARTITION BY admission_month), 0), 0.0) AS settled_pct
FROM counted
