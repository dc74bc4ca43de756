-- Forwarding header of each custom event.
SELECT event_date, event_timestamp, user_pseudo_id, received_at, event_name AS event,
       coalesce((list_filter(event_params, lambda p: p.key = 'environment'))[1].value.string_value, 'production') AS environment,
       coalesce((list_filter(event_params, lambda p: p.key = 'page_name'))[1].value.string_value, '') AS page_name,
       coalesce(len(list_distinct(list_filter(list_transform(event_params, lambda p: p.key), lambda k: k IS NOT NULL))), 0)::INTEGER AS param_count
FROM app_events
WHERE event_name NOT IN ('first_open', 'consent_granted', 'consent_declined', 'app_open', 'session_start', 'screen_view')
