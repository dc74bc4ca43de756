-- Volume anomalies of D-7..D-1 of 2025-10-13 against the previous seven rows of each series.
WITH d AS (
  SELECT event_date, platform, event_name, count(*) AS daily_count
  FROM app_events
  WHERE event_date BETWEEN DATE '2025-09-06' AND DATE '2025-10-12'
    AND event_name NOT IN ('user_engagement', 'screen_view', 'session_start', 'app_open', 'os_update', 'app_update')
  GROUP BY event_date, platform, event_name
), s AS (
  SELECT *, count(daily_count) OVER w AS n, sum(daily_count) OVER w AS sx,
         sum(daily_count::HUGEINT * daily_count) OVER w AS sq,
         lag(daily_count) OVER (PARTITION BY platform, event_name ORDER BY event_date) AS prev
  FROM d
  WINDOW w AS (PARTITION BY platform, event_name ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), z AS (
  SELECT *, n * sq - sx * sx AS var_num, n * daily_count - sx AS dev_num FROM s
  WHERE event_date >= DATE '2025-10-06' AND n > 0 AND sx >= 100 * n
), g AS (
  SELECT *, CASE WHEN var_num > 0 AND dev_num * dev_num > 9 * var_num THEN 'CRITICAL'
                 WHEN var_num > 0 AND dev_num * dev_num > 4 * var_num THEN 'WARNING' END AS alert_status,
         sx::DOUBLE / n AS mean, sqrt(var_num::DOUBLE) / n AS sd,
         dev_num::DOUBLE / sqrt(var_num::DOUBLE) AS zz
  FROM z
), o AS (
  SELECT event_date, platform, event_name,
         CASE WHEN event_name IN ('payment_completed', 'claim_submitted', 'login_success', 'signup_completed', 'consent_granted') THEN 'P0'
              WHEN event_name IN ('purchase_initiated', 'payment_failed', 'onboarding_step_completed', 'claim_started', 'document_uploaded') THEN 'P1'
              ELSE 'P2' END AS event_priority,
         daily_count,
         sign(mean) * floor(abs(mean) * 10 + 0.5) / 10 AS rolling_avg_7d,
         sign(sd) * floor(abs(sd) * 10 + 0.5) / 10 AS rolling_stddev_7d,
         sign(zz) * floor(abs(zz) * 100 + 0.5) / 100 AS z_score,
         CASE WHEN prev IS NOT NULL AND prev <> 0 THEN
           sign(100.0::DOUBLE * (daily_count - prev) / prev) * floor(abs(100.0::DOUBLE * (daily_count - prev) / prev) * 10 + 0.5) / 10 END AS dod_change_pct,
         alert_status,
         CASE WHEN dev_num < 0 THEN 'DROP' WHEN dev_num > 0 THEN 'SPIKE' ELSE 'STABLE' END AS direction
  FROM g WHERE alert_status IS NOT NULL
)
SELECT *, '[' || alert_status || '] ' || event_name || ' on ' || platform || ' — ' || daily_count::VARCHAR
          || ' events vs ' || CAST(rolling_avg_7d AS DECIMAL(38, 1))::VARCHAR || ' expected (z='
          || CAST(z_score AS DECIMAL(38, 2))::VARCHAR || ', ' || direction || ', '
          || coalesce(CAST(abs(dod_change_pct) AS DECIMAL(38, 1))::VARCHAR, '?') || '% DoD)' AS alert_message
FROM o
