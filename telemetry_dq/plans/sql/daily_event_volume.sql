-- Daily volume per platform and event, D-37..D-1 of 2025-10-13, automatic events excluded.
SELECT event_date, platform, event_name, count(*) AS daily_count
FROM app_events
WHERE event_date BETWEEN DATE '2025-09-06' AND DATE '2025-10-12'
  AND event_name NOT IN ('user_engagement', 'screen_view', 'session_start', 'app_open', 'os_update', 'app_update')
GROUP BY event_date, platform, event_name
