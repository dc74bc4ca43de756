-- Check 3 for run date 2025-10-13: deprecated or non-snake-case names, D-30..D-1.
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
