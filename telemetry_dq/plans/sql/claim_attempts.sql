-- Claim attempts of authenticated users, D-30..D-1 of 2025-10-13.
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
  FROM r
  WHERE (NOT (upper(platform) = 'ANDROID' AND v_major = 4 AND v_minor < 12)) IS TRUE
)
SELECT attempt_key, upper(max(platform)) AS platform, coalesce(max(ctype), 'unknown') AS claim_type,
       bool_or(event_name = 'claim_started') AS did_start,
       bool_or(event_name = 'claim_step_completed' AND step = 1) IS TRUE AS did_step_1,
       bool_or(event_name = 'claim_step_completed' AND step = 2) IS TRUE AS did_step_2,
       bool_or(event_name = 'claim_step_completed' AND step = 3) IS TRUE AS did_step_3,
       bool_or(event_name = 'claim_step_completed' AND step = 4) IS TRUE AS did_step_4,
       bool_or(event_name = 'document_uploaded') AS did_upload,
       bool_or(event_name = 'claim_submitted') AS did_submit,
       min(event_timestamp) FILTER (WHERE event_name = 'claim_started') AS ts_started,
       min(event_timestamp) FILTER (WHERE event_name = 'claim_submitted') AS ts_submitted
FROM kept GROUP BY attempt_key
