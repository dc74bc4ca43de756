-- All sixteen catalogued rules, each as its own statement, OK rows kept.
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, (coalesce((list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value, '') = '') IS TRUE AS failed
  FROM app_events WHERE event_name IN ('payment_completed', 'claim_submitted', 'login_success', 'logout')
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'C-01' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P0' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN rate > 1 THEN 'CRITICAL' WHEN rate > 0 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, (coalesce((list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value, '') = '') IS TRUE AS failed
  FROM app_events WHERE event_name IN ('payment_completed', 'payment_refunded')
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'C-02' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P0' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN rate > 0 THEN 'CRITICAL' WHEN false THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, (coalesce((list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value, '') = '') IS TRUE AS failed
  FROM app_events WHERE event_name IN ('claim_submitted', 'claim_approved', 'claim_rejected')
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'C-03' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P0' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN rate > 0 THEN 'CRITICAL' WHEN false THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, ((list_filter(event_params, lambda p: p.key = 'amount'))[1].value.double_value IS NULL OR isnan((list_filter(event_params, lambda p: p.key = 'amount'))[1].value.double_value) OR (list_filter(event_params, lambda p: p.key = 'amount'))[1].value.double_value <= 0) IS TRUE AS failed
  FROM app_events WHERE event_name = 'payment_completed'
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'C-04' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P0' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN rate > 0 THEN 'CRITICAL' WHEN false THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, ((list_filter(event_params, lambda p: p.key = 'step_index'))[1].value.int_value IS NULL OR (list_filter(event_params, lambda p: p.key = 'step_index'))[1].value.int_value NOT BETWEEN 1 AND 6) IS TRUE AS failed
  FROM app_events WHERE event_name = 'onboarding_step_completed'
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'C-05' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P1' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN rate > 5 THEN 'CRITICAL' WHEN rate > 2 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, (coalesce((list_filter(event_params, lambda p: p.key = 'auth_method'))[1].value.string_value, '') = '') IS TRUE AS failed
  FROM app_events WHERE event_name IN ('login_success', 'signup_completed')
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'C-06' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P1' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN false THEN 'CRITICAL' WHEN rate > 1 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, (coalesce((list_filter(event_params, lambda p: p.key = 'document_type'))[1].value.string_value, '') = '') IS TRUE AS failed
  FROM app_events WHERE event_name = 'document_uploaded'
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'C-07' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P2' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN false THEN 'CRITICAL' WHEN rate > 3 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, event_timestamp, received_at, (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value AS k, coalesce((list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value, '') <> '' AS keyed
  FROM app_events WHERE event_name = 'payment_completed'
), n AS (
  SELECT *, CASE WHEN keyed THEN row_number() OVER (PARTITION BY k ORDER BY event_timestamp, received_at, platform NULLS FIRST) END AS rn
  FROM r
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE rn > 1) AS anomaly_count
  FROM n GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'U-01' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P0' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN rate > 0 THEN 'CRITICAL' WHEN false THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, event_timestamp, received_at, (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS k, coalesce((list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value, '') <> '' AS keyed
  FROM app_events WHERE event_name = 'claim_submitted'
), n AS (
  SELECT *, CASE WHEN keyed THEN row_number() OVER (PARTITION BY k ORDER BY event_timestamp, received_at, platform NULLS FIRST) END AS rn
  FROM r
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE rn > 1) AS anomaly_count
  FROM n GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'U-02' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P0' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN rate > 0 THEN 'CRITICAL' WHEN false THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, event_timestamp, received_at, struct_pack(d := user_pseudo_id, s := (list_filter(event_params, lambda p: p.key = 'step_index'))[1].value.int_value) AS k, user_pseudo_id IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'step_index'))[1].value.int_value IS NOT NULL AS keyed
  FROM app_events WHERE event_name = 'onboarding_step_completed'
), n AS (
  SELECT *, CASE WHEN keyed THEN row_number() OVER (PARTITION BY k ORDER BY event_timestamp, received_at, platform NULLS FIRST) END AS rn
  FROM r
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE rn > 1) AS anomaly_count
  FROM n GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'U-03' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P1' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN false THEN 'CRITICAL' WHEN rate > 1 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, (regexp_matches(event_name, '[^a-z0-9_]')) IS TRUE AS failed
  FROM app_events WHERE true
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'CF-01' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P1' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN false THEN 'CRITICAL' WHEN rate > 0 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, (event_name IN ('submit_claim', 'notif_clicked', 'documentUploaded', 'payment_screen_view', 'user_registered', 'step_done')) IS TRUE AS failed
  FROM app_events WHERE true
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'CF-02' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P1' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN false THEN 'CRITICAL' WHEN rate > 0 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, ((list_filter(event_params, lambda p: p.key = 'auth_method'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'auth_method'))[1].value.string_value NOT IN ('email', 'google', 'apple', 'sms')) IS TRUE AS failed
  FROM app_events WHERE event_name IN ('login_success', 'signup_completed')
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'CF-03' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P1' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN false THEN 'CRITICAL' WHEN rate > 0 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, ((list_filter(event_params, lambda p: p.key = 'error_type'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'error_type'))[1].value.string_value NOT IN ('auth_error', 'network_timeout', 'validation_failed', 'server_error', 'permission_denied', 'session_expired', 'file_too_large', 'unsupported_format', 'payment_declined', 'unknown')) IS TRUE AS failed
  FROM app_events WHERE event_name = 'error_occurred'
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'CF-04' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P2' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN false THEN 'CRITICAL' WHEN rate > 5 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, ((list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.string_value NOT IN ('property', 'vehicle', 'health', 'travel')) IS TRUE AS failed
  FROM app_events WHERE event_name IN ('claim_started', 'claim_step_completed', 'claim_submitted')
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'CF-05' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P1' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN false THEN 'CRITICAL' WHEN rate > 0 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name, (platform IS NULL OR platform NOT IN ('IOS', 'ANDROID')) IS TRUE AS failed
  FROM app_events WHERE true
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'CF-06' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P2' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN false THEN 'CRITICAL' WHEN rate > 0 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
)
