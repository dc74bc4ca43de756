-- Per P0/P1 catalog event: presence and parameter keys on each listed platform.
WITH cat AS (
  SELECT event_name, list_transform(platforms, lambda x: upper(x)) AS listed FROM event_catalog
  WHERE priority IN ('P0', 'P1') AND NOT deprecated
), k AS (
  SELECT a.event_name, upper(a.platform) AS plat,
         list_sort(list_distinct(list_filter(flatten(list(list_transform(coalesce(a.event_params, []), lambda p: p.key))),
                                             lambda x: x IS NOT NULL))) AS keys
  FROM app_events a JOIN cat ON cat.event_name = a.event_name
  WHERE upper(a.platform) IN ('IOS', 'ANDROID') GROUP BY a.event_name, upper(a.platform)
), j AS (
  SELECT cat.event_name, cat.listed, i.event_name IS NOT NULL AS ios_sent, n.event_name IS NOT NULL AS android_sent,
         coalesce(i.keys, []::VARCHAR[]) AS ios_keys, coalesce(n.keys, []::VARCHAR[]) AS android_keys
  FROM cat LEFT JOIN k i ON i.event_name = cat.event_name AND i.plat = 'IOS'
           LEFT JOIN k n ON n.event_name = cat.event_name AND n.plat = 'ANDROID'
)
SELECT event_name, ios_sent, android_sent, ios_keys, android_keys,
       list_filter(ios_keys, lambda x: NOT list_contains(android_keys, x)) AS ios_only_keys,
       list_filter(android_keys, lambda x: NOT list_contains(ios_keys, x)) AS android_only_keys,
       (NOT list_contains(listed, 'IOS') OR ios_sent) AND (NOT list_contains(listed, 'ANDROID') OR android_sent)
         AND (NOT (list_contains(listed, 'IOS') AND list_contains(listed, 'ANDROID')) OR ios_keys = android_keys) AS parity
FROM j
