-- Check 1 for run date 2025-10-13: key events with blank identifiers, D-14..D-1.
WITH r AS (
  SELECT event_date, platform, event_name, app_info.version AS app_version,
         (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value AS uid,
         (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value AS txn,
         (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS cid
  FROM app_events
  WHERE event_date BETWEEN DATE '2025-09-29' AND DATE '2025-10-12'
    AND event_name IN ('payment_completed', 'claim_submitted', 'claim_approved', 'login_success',
                       'signup_completed', 'purchase_initiated', 'payment_failed', 'claim_started',
                       'document_uploaded', 'onboarding_completed', 'logout')
), g AS (
  SELECT event_date, platform, event_name, app_version, count(*) AS total,
         count(*) FILTER (WHERE uid IS NULL OR uid = '') AS u,
         count(*) FILTER (WHERE event_name = 'payment_completed' AND (txn IS NULL OR txn = '')) AS t,
         count(*) FILTER (WHERE event_name = 'claim_submitted' AND (cid IS NULL OR cid = '')) AS c
  FROM r GROUP BY event_date, platform, event_name, app_version
), s AS (
  SELECT *, u + t + c AS anomaly_count,
         CASE WHEN event_name IN ('payment_completed', 'claim_submitted', 'claim_approved',
                                  'login_success', 'signup_completed') THEN 'P0' ELSE 'P1' END AS priority,
         100.0::DOUBLE * (u + t + c) / total AS rate
  FROM g
), graded AS (
  SELECT *, CASE WHEN priority = 'P0' AND anomaly_count > 0 THEN 'CRITICAL'
                 WHEN priority = 'P1' AND u::DOUBLE / total > 0.03 THEN 'CRITICAL'
                 WHEN priority = 'P1' AND u > 0 THEN 'WARNING' ELSE 'OK' END AS alert_status
  FROM s
)
SELECT 'CHECK_01_NULL_IDENTIFIERS' AS check_id, event_date, platform, event_name, app_version,
       priority, total, anomaly_count,
       sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct, alert_status
FROM graded WHERE alert_status <> 'OK'
