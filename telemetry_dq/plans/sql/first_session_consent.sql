-- First sessions after install: without a consent answer, and answering before custom events.
WITH i AS (
  SELECT user_pseudo_id, min(event_timestamp) AS t0 FROM app_events
  WHERE event_name = 'first_open' AND user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
), d AS (
  SELECT i.user_pseudo_id,
         min(e.event_timestamp) FILTER (WHERE e.event_name IN ('consent_granted', 'consent_declined')) AS c,
         min(e.event_timestamp) FILTER (WHERE e.event_name NOT IN ('first_open', 'consent_granted', 'consent_declined', 'app_open', 'session_start', 'screen_view')) AS x
  FROM i JOIN app_events e ON e.user_pseudo_id = i.user_pseudo_id
   AND e.event_timestamp >= i.t0 AND e.event_timestamp < i.t0 + 1800000000
  GROUP BY i.user_pseudo_id
), g AS (
  SELECT count(*) AS first_sessions, count(*) FILTER (WHERE c IS NULL) AS without_consent,
         count(*) FILTER (WHERE c IS NOT NULL AND (x IS NULL OR c < x)) AS consent_first
  FROM d
)
SELECT first_sessions, without_consent,
       sign(100.0::DOUBLE * without_consent / nullif(first_sessions, 0)) * floor(abs(100.0::DOUBLE * without_consent / nullif(first_sessions, 0)) * 100 + 0.5) / 100 AS without_consent_pct,
       consent_first,
       sign(100.0::DOUBLE * consent_first / nullif(first_sessions, 0)) * floor(abs(100.0::DOUBLE * consent_first / nullif(first_sessions, 0)) * 100 + 0.5) / 100 AS consent_first_pct,
       'P0' AS priority,
       CASE WHEN 100.0::DOUBLE * without_consent / nullif(first_sessions, 0) > 5 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM g
