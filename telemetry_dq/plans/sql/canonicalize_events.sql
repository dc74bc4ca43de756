-- Deprecated event names renamed to their catalogued successors.
SELECT a.event_date, a.event_timestamp, coalesce(r.replaced_by, a.event_name) AS event_name, a.user_pseudo_id,
       a.platform, a.app_info, a.event_params, a.received_at
FROM app_events a LEFT JOIN (SELECT event_name, replaced_by FROM event_catalog
                             WHERE deprecated AND replaced_by IS NOT NULL) r ON r.event_name = a.event_name
