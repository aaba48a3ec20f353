-- The ingest gate over admission_records and condition_catalog, as plain SQL.
-- Defines: dim (condition dimension), tagged (every line with parsed values
-- and its first failing rule), clean (kept lines, typed, with condition id,
-- name and category).
WITH dim AS (
  SELECT CAST(row_number() OVER (ORDER BY condition_name) AS INTEGER) AS condition_id,
         condition_name, condition_category
  FROM condition_catalog
),
trimmed AS (
  SELECT source_file, line_no, received_at,
         age AS raw_age, gender AS raw_gender, blood_type AS raw_blood_type,
         medical_condition AS raw_medical_condition, date_of_admission AS raw_date_of_admission,
         hospital AS raw_hospital, insurance_provider AS raw_insurance_provider,
         billing_amount AS raw_billing_amount, admission_type AS raw_admission_type,
         discharge_date AS raw_discharge_date, test_results AS raw_test_results,
         trim(age, ' ' || chr(9)) AS t_age,
         trim(gender, ' ' || chr(9)) AS t_gender,
         trim(blood_type, ' ' || chr(9)) AS t_blood_type,
         trim(medical_condition, ' ' || chr(9)) AS t_condition,
         trim(hospital, ' ' || chr(9)) AS t_hospital,
         trim(insurance_provider, ' ' || chr(9)) AS t_insurer,
         trim(billing_amount, ' ' || chr(9)) AS t_billing,
         trim(admission_type, ' ' || chr(9)) AS t_type,
         trim(test_results, ' ' || chr(9)) AS t_result,
         trim(date_of_admission, ' ' || chr(9)) AS t_adm,
         trim(discharge_date, ' ' || chr(9)) AS t_dis
  FROM admission_records
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_age, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(t_age AS DOUBLE) END AS age_d,
    CASE WHEN regexp_full_match(t_billing, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(t_billing AS DOUBLE) END AS billing_d,
    CASE WHEN regexp_full_match(t_adm, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
          AND (length(t_adm) = 10 OR (TRY_CAST(substr(t_adm, 12, 2) AS INTEGER) <= 23
               AND TRY_CAST(substr(t_adm, 15, 2) AS INTEGER) <= 59
               AND (length(t_adm) = 16 OR TRY_CAST(substr(t_adm, 18, 2) AS INTEGER) <= 59)))
         THEN CAST(TRY_CAST(substr(t_adm, 1, 10) AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400
              + CASE WHEN length(t_adm) = 10 THEN 0
                     ELSE TRY_CAST(substr(t_adm, 12, 2) AS INTEGER) * 3600
                        + TRY_CAST(substr(t_adm, 15, 2) AS INTEGER) * 60
                        + CASE WHEN length(t_adm) = 19 THEN TRY_CAST(substr(t_adm, 18, 2) AS INTEGER) ELSE 0 END
                END
    END AS adm_ts,
    CASE WHEN regexp_full_match(t_dis, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
          AND (length(t_dis) = 10 OR (TRY_CAST(substr(t_dis, 12, 2) AS INTEGER) <= 23
               AND TRY_CAST(substr(t_dis, 15, 2) AS INTEGER) <= 59
               AND (length(t_dis) = 16 OR TRY_CAST(substr(t_dis, 18, 2) AS INTEGER) <= 59)))
         THEN CAST(TRY_CAST(substr(t_dis, 1, 10) AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400
              + CASE WHEN length(t_dis) = 10 THEN 0
                     ELSE TRY_CAST(substr(t_dis, 12, 2) AS INTEGER) * 3600
                        + TRY_CAST(substr(t_dis, 15, 2) AS INTEGER) * 60
                        + CASE WHEN length(t_dis) = 19 THEN TRY_CAST(substr(t_dis, 18, 2) AS INTEGER) ELSE 0 END
                END
    END AS dis_ts
  FROM trimmed
),
tagged AS (
  SELECT *,
    CASE
      WHEN age_d IS NULL OR t_gender IS NULL OR t_blood_type IS NULL OR t_condition IS NULL
        OR t_hospital IS NULL OR t_insurer IS NULL OR t_type IS NULL OR t_result IS NULL
        OR billing_d IS NULL OR adm_ts IS NULL OR dis_ts IS NULL THEN 'structural'
      WHEN t_gender NOT IN ('Male', 'Female')
        OR t_type NOT IN ('Emergency', 'Urgent', 'Elective')
        OR t_result NOT IN ('Normal', 'Abnormal', 'Inconclusive')
        OR age_d < 0 OR age_d > 120 THEN 'constraint'
      WHEN dis_ts < adm_ts THEN 'date_order'
      WHEN dis_ts - adm_ts < 86400 THEN 'los'
    END AS reason
  FROM parsed
),
clean AS (
  SELECT t.source_file, t.line_no, t.received_at,
         CAST(trunc(t.age_d) AS INTEGER) AS age,
         t.t_gender AS gender, t.t_blood_type AS blood_type,
         d.condition_id, t.t_condition AS condition_name, d.condition_category,
         t.t_hospital AS hospital_name, t.t_insurer AS insurance_provider,
         CAST(DATE '1970-01-01' + CAST(floor(t.adm_ts / 86400) AS INTEGER) AS DATE) AS admission_date,
         CAST(DATE '1970-01-01' + CAST(floor(t.dis_ts / 86400) AS INTEGER) AS DATE) AS discharge_date,
         CAST(floor((t.dis_ts - t.adm_ts) / 86400) AS INTEGER) AS length_of_stay_days,
         t.t_type AS admission_type, t.billing_d AS billing_amount,
         CASE WHEN t.billing_d >= 0 THEN 1 ELSE 0 END AS billing_is_valid,
         t.t_result AS test_result
  FROM tagged t JOIN dim d ON t.t_condition = d.condition_name
  WHERE t.reason IS NULL
)
