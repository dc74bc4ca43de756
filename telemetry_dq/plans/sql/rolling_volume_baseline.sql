-- Rolling mean and population deviation of the previous seven rows of each daily series.
WITH d AS (
  SELECT event_date, platform, event_name, count(*) AS daily_count
  FROM app_events
  WHERE event_date BETWEEN DATE '2025-09-06' AND DATE '2025-10-12'
    AND event_name NOT IN ('user_engagement', 'screen_view', 'session_start', 'app_open', 'os_update', 'app_update')
  GROUP BY event_date, platform, event_name
)
SELECT event_date, platform, event_name, daily_count,
       avg(daily_count) OVER w AS rolling_avg_7d,
       stddev_pop(daily_count) OVER w AS rolling_stddev_7d,
       lag(daily_count) OVER (PARTITION BY platform, event_name ORDER BY event_date) AS prev_day_count
FROM d
WINDOW w AS (PARTITION BY platform, event_name ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
