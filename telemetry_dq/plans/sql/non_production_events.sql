-- Debug and staging events in production data.
SELECT event_date, platform, (list_filter(event_params, lambda p: p.key = 'environment'))[1].value.string_value AS environment, count(*) AS events,
       count(DISTINCT user_pseudo_id) AS devices
FROM app_events WHERE (list_filter(event_params, lambda p: p.key = 'environment'))[1].value.string_value IN ('debug', 'staging')
GROUP BY event_date, platform, (list_filter(event_params, lambda p: p.key = 'environment'))[1].value.string_value
