-- monthly_admissions_trend: composed after _gate.sql (CTEs dim, tagged, clean)
, monthly AS (
  SELECT strftime(admission_date, '%Y-%m') AS month, count(*) AS n
  FROM clean 
  GROUP BY ALL
), lagged AS (
  SELECT *, lag(n) OVER (w) AS prev,
         avg(n) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling,
         count(*) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rows_in_frame
  FROM monthly
  WINDOW w AS (ORDER BY month)
)
SELECT month, CAST(n AS BIGINT) AS encounter_count, CAST(prev AS BIGINT) AS prev_month_count,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE CAST(round(CAST((n - prev) * CAST(100 AS DOUBLE) / prev AS DECIMAL(38,10)), 2) AS DOUBLE) END AS pct_change,
       CAST(round(CAST(rolling AS DECIMAL(38,10)), 2) AS DOUBLE) AS rolling_avg_3mo
FROM lagged
