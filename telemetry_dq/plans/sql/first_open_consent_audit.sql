-- New installs of 2025-10-12 and their consent behaviour on that day.
WITH d AS (
  SELECT user_pseudo_id,
         min(event_timestamp) FILTER (WHERE event_name = 'first_open') AS t_open,
         min(event_timestamp) FILTER (WHERE event_name IN ('consent_granted', 'consent_declined')) AS t_consent,
         min(event_timestamp) FILTER (WHERE event_name NOT IN ('first_open', 'consent_granted', 'consent_declined', 'app_open', 'session_start', 'screen_view')) AS t_custom
  FROM app_events WHERE event_date = DATE '2025-10-12' GROUP BY user_pseudo_id
), i AS (SELECT * FROM d WHERE t_open IS NOT NULL)
SELECT count(*) AS new_installs,
       count(*) FILTER (WHERE t_custom < t_consent) AS pre_consent_custom_events,
       count(*) FILTER (WHERE t_consent IS NULL AND t_custom IS NOT NULL) AS missing_consent_event,
       sign(100.0::DOUBLE * count(*) FILTER (WHERE t_custom < t_consent) / nullif(count(*), 0))
         * floor(abs(100.0::DOUBLE * count(*) FILTER (WHERE t_custom < t_consent) / nullif(count(*), 0)) * 100 + 0.5) / 100 AS violation_rate_pct
FROM i
