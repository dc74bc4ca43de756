-- Daily volume with every date of D-37..D-1 present for each series seen in the window.
WITH d AS (
  SELECT event_date, platform, event_name, count(*) AS daily_count
  FROM app_events
  WHERE event_date BETWEEN DATE '2025-09-06' AND DATE '2025-10-12'
    AND event_name NOT IN ('user_engagement', 'screen_view', 'session_start', 'app_open', 'os_update', 'app_update')
  GROUP BY event_date, platform, event_name
), series AS (SELECT DISTINCT platform, event_name FROM d),
dates AS (SELECT CAST(unnest(generate_series(DATE '2025-09-06', DATE '2025-10-12', INTERVAL 1 DAY)) AS DATE) AS event_date)
SELECT dates.event_date, series.platform, series.event_name, coalesce(d.daily_count, 0) AS daily_count
FROM series CROSS JOIN dates
LEFT JOIN d ON d.event_date = dates.event_date AND d.platform IS NOT DISTINCT FROM series.platform
           AND d.event_name = series.event_name
