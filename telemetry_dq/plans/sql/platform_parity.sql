-- Check 4 for run date 2025-10-13: iOS/Android ratio of D-7..D-1 against D-37..D-8.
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
