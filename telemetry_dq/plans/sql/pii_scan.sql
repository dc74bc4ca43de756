-- Personal data in any parameter entry: e-mail addresses, phone numbers, denied keys.
WITH e AS (SELECT event_name, user_pseudo_id, unnest(event_params) AS p FROM app_events),
f AS (
  SELECT event_name, user_pseudo_id, p.key AS param_key, 'email' AS finding FROM e
  WHERE regexp_matches(p.value.string_value, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')
  UNION ALL
  SELECT event_name, user_pseudo_id, p.key, 'phone' FROM e
  WHERE regexp_matches(p.value.string_value, '\+?[0-9](?:[ .-]?[0-9]){8,}')
  UNION ALL
  SELECT event_name, user_pseudo_id, p.key, 'denied_key' FROM e
  WHERE p.key IN ('first_name', 'last_name', 'full_name', 'name', 'email', 'phone', 'phone_number',
                  'address', 'street', 'postcode', 'query_text', 'search_term')
)
SELECT event_name, param_key, finding, count(*) AS entries, count(DISTINCT user_pseudo_id) AS devices
FROM f GROUP BY event_name, param_key, finding
