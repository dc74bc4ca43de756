-- The stored event table holds every exported row unchanged.
SELECT event_date, event_timestamp, event_name, user_pseudo_id, platform, app_info, event_params, received_at
FROM app_events
