-- Traffic per event name and platform labelled against the catalog.
WITH t AS (SELECT event_name, platform, count(*) AS events FROM app_events GROUP BY event_name, platform)
SELECT t.event_name, t.platform, t.events, c.category, c.priority, c.owner_team,
       CASE WHEN c.event_name IS NULL THEN 'unknown'
            WHEN c.deprecated THEN 'deprecated'
            WHEN t.platform IS NULL OR NOT list_contains(list_transform(c.platforms, lambda x: upper(x)), upper(t.platform)) THEN 'unlisted_platform'
            ELSE 'approved' END AS status
FROM t LEFT JOIN event_catalog c ON c.event_name = t.event_name
