-- Custom events pass only when the device's consent is granted at their time.
WITH facts AS (
  SELECT user_pseudo_id, t, CASE WHEN bool_or(v = 'denied') THEN 'denied' ELSE 'granted' END AS v
  FROM (
    SELECT user_pseudo_id, event_timestamp AS t,
           CASE WHEN event_name = 'consent_granted' THEN 'granted'
                WHEN event_name = 'consent_declined' THEN 'denied'
                WHEN event_name = 'consent_updated'
                     AND (list_filter(event_params, lambda p: p.key = 'consent_analytics'))[1].value.string_value IN ('granted', 'denied')
                THEN (list_filter(event_params, lambda p: p.key = 'consent_analytics'))[1].value.string_value END AS v
    FROM app_events WHERE user_pseudo_id IS NOT NULL
    UNION ALL
    SELECT user_pseudo_id, epoch_us(changed_at) AS t, consent_analytics AS v FROM consent_records
  ) WHERE v IS NOT NULL GROUP BY user_pseudo_id, t
), st AS (
  SELECT e.*, coalesce(f.v, 'unknown') AS consent_state
  FROM app_events e ASOF LEFT JOIN facts f
    ON e.user_pseudo_id = f.user_pseudo_id AND e.event_timestamp >= f.t
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, received_at, consent_state,
       event_name IN ('first_open', 'consent_granted', 'consent_declined', 'app_open', 'session_start', 'screen_view')
         OR consent_state = 'granted' AS accepted
FROM st
