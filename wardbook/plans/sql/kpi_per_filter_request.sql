-- kpi_per_filter_request: composed after _gate.sql (CTEs dim, tagged, clean)
, req AS (
  SELECT request_id,
         nullif(trim(start_date, ' ' || chr(9)), '') AS s_start,
         nullif(trim(end_date, ' ' || chr(9)), '') AS s_end,
         nullif(trim(condition, ' ' || chr(9)), '') AS f_condition,
         nullif(trim(admission_type, ' ' || chr(9)), '') AS f_type,
         nullif(trim(insurance_provider, ' ' || chr(9)), '') AS f_insurer,
         nullif(trim(gender, ' ' || chr(9)), '') AS f_gender
  FROM dashboard_requests
), dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_start, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(regexp_extract(s_start, '^([0-9]{4})', 1) || '-' || lpad(regexp_extract(s_start, '^[0-9]{4}-([0-9]{1,2})', 1), 2, '0')
                       || '-' || lpad(regexp_extract(s_start, '-([0-9]{1,2})$', 1), 2, '0') AS DATE) END AS d_start,
    CASE WHEN regexp_full_match(s_end, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(regexp_extract(s_end, '^([0-9]{4})', 1) || '-' || lpad(regexp_extract(s_end, '^[0-9]{4}-([0-9]{1,2})', 1), 2, '0')
                       || '-' || lpad(regexp_extract(s_end, '-([0-9]{1,2})$', 1), 2, '0') AS DATE) END AS d_end
  FROM req
), checked AS (
  SELECT *,
    CASE
      WHEN s_start IS NOT NULL AND d_start IS NULL THEN 'start_date_format'
      WHEN s_end IS NOT NULL AND d_end IS NULL THEN 'end_date_format'
      WHEN length(f_condition) > 120 THEN 'condition_too_long'
      WHEN f_type IS NOT NULL AND f_type NOT IN ('Emergency', 'Urgent', 'Elective') THEN 'admission_type_unknown'
      WHEN length(f_insurer) > 120 THEN 'insurance_provider_too_long'
      WHEN f_gender IS NOT NULL AND f_gender NOT IN ('Male', 'Female') THEN 'gender_unknown'
      WHEN d_end < d_start THEN 'date_order'
      WHEN f_condition IS NOT NULL AND f_condition NOT IN (SELECT condition_name FROM dim) THEN 'condition_unknown'
      WHEN f_insurer IS NOT NULL AND f_insurer NOT IN (SELECT insurance_provider FROM clean) THEN 'insurance_provider_unknown'
    END AS error
  FROM dated
)
SELECT r.request_id,
       CAST(count(c.line_no) AS BIGINT) AS total_encounters,
       CAST(round(CAST(avg(c.length_of_stay_days) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_los_days,
       CAST(round(CAST(avg(CASE WHEN c.billing_is_valid = 1 THEN c.billing_amount END) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_billing_amount,
       min(c.admission_date) AS min_admission_date,
       max(c.admission_date) AS max_admission_date,
       CAST(count(c.line_no) FILTER (WHERE c.billing_is_valid = 0) AS BIGINT) AS invalid_billing_count
FROM checked r
LEFT JOIN clean c
  ON (r.d_start IS NULL OR c.admission_date >= r.d_start)
 AND (r.d_end IS NULL OR c.admission_date <= r.d_end)
 AND (r.f_condition IS NULL OR c.condition_name = r.f_condition)
 AND (r.f_type IS NULL OR c.admission_type = r.f_type)
 AND (r.f_insurer IS NULL OR c.insurance_provider = r.f_insurer)
 AND (r.f_gender IS NULL OR c.gender = r.f_gender)
WHERE r.error IS NULL
GROUP BY r.request_id
