-- Check 2 for run date 2025-10-13: rows minus distinct non-NULL keys, D-7..D-1.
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
