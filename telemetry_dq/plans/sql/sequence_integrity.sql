-- Check 5 for run date 2025-10-13: conversions with no strictly earlier start on the same
-- device and date, D-7..D-1.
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
