-- The five checks of run date 2025-10-13 with routing by priority.
WITH a AS (
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_date, platform, event_name,
         CASE WHEN event_name = 'payment_completed'
              THEN (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value
              ELSE (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value END AS k
  FROM app_events
  WHERE event_date BETWEEN DATE '2025-10-06' AND DATE '2025-10-12'
    AND event_name IN ('payment_completed', 'claim_submitted')
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) - count(DISTINCT k) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
)
SELECT 'CHECK_02_DUPLICATE_CONVERSIONS' AS check_id, event_date, platform, event_name,
       NULL::VARCHAR AS app_version, 'P0' AS priority, total, anomaly_count,
       sign(100.0::DOUBLE * anomaly_count / total) * floor(abs(100.0::DOUBLE * anomaly_count / total) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       'CRITICAL' AS alert_status
FROM g WHERE anomaly_count > 0
)
UNION ALL
SELECT * FROM (
SELECT 'CHECK_03_NAMING_COMPLIANCE' AS check_id, event_date, platform, event_name,
       NULL::VARCHAR AS app_version, 'P1' AS priority, count(*) AS total, count(*) AS anomaly_count,
       NULL::DOUBLE AS anomaly_rate_pct, 'WARNING' AS alert_status
FROM app_events
WHERE event_date BETWEEN DATE '2025-09-13' AND DATE '2025-10-12'
  AND event_name NOT IN ('app_open', 'session_start', 'first_open', 'screen_view', 'user_engagement',
                         'os_update', 'app_update', 'consent_granted', 'consent_declined')
  AND (event_name IN ('submit_claim', 'notif_clicked', 'documentUploaded', 'payment_screen_view',
                      'user_registered', 'step_done')
       OR regexp_matches(event_name, '[^a-z0-9_]'))
GROUP BY event_date, platform, event_name
)
UNION ALL
SELECT * FROM (
WITH r AS (
  SELECT event_name, upper(platform) AS plat, event_date >= DATE '2025-10-06' AS recent
  FROM app_events
  WHERE event_date BETWEEN DATE '2025-09-06' AND DATE '2025-10-12'
    AND upper(platform) IN ('IOS', 'ANDROID')
    AND event_name NOT IN ('user_engagement', 'os_update', 'app_update')
), g AS (
  SELECT event_name,
         count(*) FILTER (WHERE NOT recent AND plat = 'IOS') AS bi,
         count(*) FILTER (WHERE NOT recent AND plat = 'ANDROID') AS ba,
         count(*) FILTER (WHERE recent AND plat = 'IOS') AS ri,
         count(*) FILTER (WHERE recent AND plat = 'ANDROID') AS ra
  FROM r GROUP BY event_name
), q AS (
  SELECT *, bi::DOUBLE / nullif(ba, 0) AS base, ri::DOUBLE / nullif(ra, 0) AS cur FROM g
  WHERE ri + ra > 0
), d AS (
  SELECT *, abs(cur - base) / nullif(base, 0) AS drift FROM q WHERE base IS NOT NULL AND bi + ba > 200
), graded AS (
  SELECT *, CASE WHEN (ri = 0 AND bi > 100) OR (ra = 0 AND ba > 100) OR drift > 0.5 THEN 'CRITICAL'
                 WHEN drift > 0.3 THEN 'WARNING' ELSE 'OK' END AS alert_status
  FROM d
)
SELECT 'CHECK_04_PLATFORM_PARITY' AS check_id, DATE '2025-10-13' AS event_date,
       'IOS+ANDROID' AS platform, event_name, NULL::VARCHAR AS app_version,
       CASE WHEN event_name IN ('payment_completed', 'claim_submitted', 'login_success',
                                'signup_completed') THEN 'P0' ELSE 'P1' END AS priority,
       ri + ra AS total, abs(ri - ra) AS anomaly_count,
       sign(100 * drift) * floor(abs(100 * drift) * 10 + 0.5) / 10 AS anomaly_rate_pct, alert_status
FROM graded WHERE alert_status <> 'OK'
)
UNION ALL
SELECT * FROM (
WITH w AS (
  SELECT * FROM app_events WHERE event_date BETWEEN DATE '2025-10-06' AND DATE '2025-10-12'
), o AS (
  SELECT c.event_date, c.platform, 'payment_completed_no_initiation' AS event_name
  FROM w c
  WHERE c.event_name = 'payment_completed' AND NOT EXISTS (
    SELECT 1 FROM w s WHERE s.event_name = 'purchase_initiated' AND s.user_pseudo_id = c.user_pseudo_id
      AND s.event_date = c.event_date AND s.event_timestamp < c.event_timestamp)
  UNION ALL
  SELECT c.event_date, c.platform, 'claim_submitted_no_start'
  FROM w c
  WHERE c.event_name = 'claim_submitted' AND NOT EXISTS (
    SELECT 1 FROM w s WHERE s.event_name = 'claim_started' AND s.user_pseudo_id = c.user_pseudo_id
      AND s.event_date = c.event_date AND s.event_timestamp < c.event_timestamp)
)
SELECT 'CHECK_05_SEQUENCE_INTEGRITY' AS check_id, event_date, platform, event_name,
       NULL::VARCHAR AS app_version, 'P0' AS priority, count(*) AS total, count(*) AS anomaly_count,
       NULL::DOUBLE AS anomaly_rate_pct, 'CRITICAL' AS alert_status
FROM o GROUP BY event_date, platform, event_name
)
)
SELECT a.*, DATE '2025-10-13' AS run_date, r.destination,
       CAST(r.escalate_within_hours AS INTEGER) AS escalate_within_hours,
       CAST(r.resolve_within_hours AS INTEGER) AS resolve_within_hours
FROM a LEFT JOIN alert_routes r ON r.priority = a.priority
