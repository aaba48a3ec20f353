-- filter_error_messages: composed after _gate.sql (CTEs dim, tagged, clean)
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
SELECT request_id, error,
  CASE error
    WHEN 'start_date_format' THEN 'start_date must be in YYYY-MM-DD format'
    WHEN 'end_date_format' THEN 'end_date must be in YYYY-MM-DD format'
    WHEN 'admission_type_unknown' THEN 'admission_type must be one of Emergency, Urgent, Elective'
    WHEN 'gender_unknown' THEN 'gender must be one of Male, Female'
    WHEN 'date_order' THEN 'end_date must be greater than or equal to start_date'
    WHEN 'condition_unknown' THEN 'condition must be one of ' || (SELECT string_agg(condition_name, ', ' ORDER BY condition_name) FROM dim)
    WHEN 'insurance_provider_unknown' THEN 'insurance_provider must be one of '
      || (SELECT string_agg(insurance_provider, ', ' ORDER BY insurance_provider) FROM (SELECT DISTINCT insurance_provider FROM clean))
    ELSE 'filter value is too long'
  END AS message
FROM checked WHERE error IS NOT NULL
