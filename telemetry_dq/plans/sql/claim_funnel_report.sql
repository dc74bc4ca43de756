-- Claim funnel for run date 2025-10-13 over the attempts of claim_attempts (started only).
WITH r AS (
  SELECT *,
         (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS cid,
         (list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.string_value AS ctype,
         (list_filter(event_params, lambda p: p.key = 'step_index'))[1].value.int_value AS step,
         TRY_CAST(string_split(app_info.version, '.')[1] AS INTEGER) AS v_major,
         TRY_CAST(string_split(app_info.version, '.')[2] AS INTEGER) AS v_minor
  FROM app_events
  WHERE event_date BETWEEN DATE '2025-09-13' AND DATE '2025-10-12'
    AND event_name IN ('claim_started', 'claim_step_completed', 'document_uploaded', 'claim_submitted')
    AND (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value IS NOT NULL
), kept AS (
  SELECT *, coalesce(cid, user_pseudo_id || '-' || CAST(floor(event_timestamp / 1800000000) AS BIGINT)::VARCHAR) AS attempt_key
  FROM r WHERE (NOT (upper(platform) = 'ANDROID' AND v_major = 4 AND v_minor < 12)) IS TRUE
), a AS (
  SELECT attempt_key, upper(max(platform)) AS platform, coalesce(max(ctype), 'unknown') AS claim_type,
         bool_or(event_name = 'claim_started') AS s0,
         bool_or(event_name = 'claim_step_completed' AND step = 1) IS TRUE AS s1,
         bool_or(event_name = 'claim_step_completed' AND step = 2) IS TRUE AS s2,
         bool_or(event_name = 'claim_step_completed' AND step = 3) IS TRUE AS s3,
         bool_or(event_name = 'claim_step_completed' AND step = 4) IS TRUE AS s4,
         bool_or(event_name = 'document_uploaded') AS up,
         bool_or(event_name = 'claim_submitted') AS sub,
         min(event_timestamp) FILTER (WHERE event_name = 'claim_started') AS ts0,
         min(event_timestamp) FILTER (WHERE event_name = 'claim_submitted') AS ts1
  FROM kept GROUP BY attempt_key
), m AS (
  SELECT *, (ts1 - ts0) / 60000000.0 AS minutes FROM a WHERE s0
), g AS (
  SELECT platform, claim_type, count(*) AS started,
         count(*) FILTER (WHERE s1) AS step_1, count(*) FILTER (WHERE s2) AS step_2,
         count(*) FILTER (WHERE s3) AS step_3, count(*) FILTER (WHERE s4) AS step_4,
         count(*) FILTER (WHERE up) AS uploaded, count(*) FILTER (WHERE sub) AS submitted,
         count(*) FILTER (WHERE sub AND up) AS sub_docs,
         quantile_disc(minutes, 0.25) AS q25, quantile_disc(minutes, 0.5) AS q50,
         quantile_disc(minutes, 0.9) AS q90
  FROM m GROUP BY platform, claim_type
), p AS (
  SELECT platform, claim_type, started, step_1, step_2, step_3, step_4, uploaded, submitted,
    sign(100.0::DOUBLE * step_1 / nullif(started, 0)) * floor(abs(100.0::DOUBLE * step_1 / nullif(started, 0)) * 10 + 0.5) / 10 AS cvr_start_to_s1,
    sign(100.0::DOUBLE * step_2 / nullif(step_1, 0)) * floor(abs(100.0::DOUBLE * step_2 / nullif(step_1, 0)) * 10 + 0.5) / 10 AS cvr_s1_to_s2,
    sign(100.0::DOUBLE * step_3 / nullif(step_2, 0)) * floor(abs(100.0::DOUBLE * step_3 / nullif(step_2, 0)) * 10 + 0.5) / 10 AS cvr_s2_to_s3,
    sign(100.0::DOUBLE * step_4 / nullif(step_3, 0)) * floor(abs(100.0::DOUBLE * step_4 / nullif(step_3, 0)) * 10 + 0.5) / 10 AS cvr_s3_to_s4,
    sign(100.0::DOUBLE * uploaded / nullif(step_4, 0)) * floor(abs(100.0::DOUBLE * uploaded / nullif(step_4, 0)) * 10 + 0.5) / 10 AS cvr_s4_to_upload,
    sign(100.0::DOUBLE * submitted / nullif(uploaded, 0)) * floor(abs(100.0::DOUBLE * submitted / nullif(uploaded, 0)) * 10 + 0.5) / 10 AS cvr_upload_to_submit,
    sign(100.0::DOUBLE * submitted / nullif(started, 0)) * floor(abs(100.0::DOUBLE * submitted / nullif(started, 0)) * 10 + 0.5) / 10 AS overall_cvr,
    sign(q25) * floor(abs(q25) * 10 + 0.5) / 10 AS p25_minutes,
    sign(q50) * floor(abs(q50) * 10 + 0.5) / 10 AS p50_minutes,
    sign(q90) * floor(abs(q90) * 10 + 0.5) / 10 AS p90_minutes,
    sign(100.0::DOUBLE * sub_docs / nullif(submitted, 0)) * floor(abs(100.0::DOUBLE * sub_docs / nullif(submitted, 0)) * 10 + 0.5) / 10 AS pct_submitted_with_docs
  FROM g
)
SELECT *, CASE WHEN overall_cvr < 55 THEN 'P0 overall_cvr'
               WHEN cvr_s2_to_s3 < 72 THEN 'P1 cvr_s2_to_s3'
               WHEN cvr_s3_to_s4 < 74 THEN 'P1 cvr_s3_to_s4'
               WHEN cvr_upload_to_submit < 85 THEN 'P1 cvr_upload_to_submit'
               WHEN p90_minutes > 45 THEN 'P2 p90_minutes' END AS alert_flag
FROM p
