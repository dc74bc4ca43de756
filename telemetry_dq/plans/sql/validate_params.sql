-- Parameter contract violations per event, key and kind.
WITH con AS (
  SELECT DISTINCT event_name, param_key, value_type, required, allowed_values, min_value, max_value FROM param_contracts
), pairs AS (
  SELECT a.event_name, a.event_params, c.param_key, c.value_type, c.required, c.allowed_values, c.min_value, c.max_value
  FROM app_events a JOIN con c
    ON c.event_name = a.event_name OR (c.event_name = '*' AND a.event_name NOT IN ('first_open', 'consent_granted', 'consent_declined', 'app_open', 'session_start', 'screen_view'))
), v AS (
  SELECT *, (list_filter(event_params, lambda p: p.key = param_key))[1].value AS v FROM pairs
), f AS (
  SELECT *, coalesce((v.string_value IS NOT NULL AND v.string_value <> '') OR v.int_value IS NOT NULL
                     OR v.double_value IS NOT NULL, false) AS present,
         CASE value_type WHEN 'int' THEN v.int_value::DOUBLE WHEN 'float' THEN v.double_value END AS num
  FROM v
), k AS (
  SELECT event_name, param_key, 'missing_required' AS kind FROM f WHERE required AND NOT present
  UNION ALL
  SELECT event_name, param_key, 'wrong_type' FROM f
  WHERE present AND CASE value_type WHEN 'string' THEN v.string_value IS NULL WHEN 'int' THEN v.int_value IS NULL
                                    WHEN 'float' THEN v.double_value IS NULL ELSE false END
  UNION ALL
  SELECT event_name, param_key, 'bad_enum' FROM f
  WHERE present AND allowed_values IS NOT NULL AND v.string_value IS NOT NULL
    AND NOT list_contains(allowed_values, v.string_value)
  UNION ALL
  SELECT event_name, param_key, 'out_of_range' FROM f WHERE present AND (num < min_value OR num > max_value)
  UNION ALL
  SELECT event_name, 'currency', 'bad_currency' FROM app_events
  WHERE coalesce(((list_filter(event_params, lambda p: p.key = 'currency'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'currency'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'currency'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'currency'))[1].value.double_value IS NOT NULL, false) AND NOT coalesce(regexp_full_match((list_filter(event_params, lambda p: p.key = 'currency'))[1].value.string_value, '[A-Z]{3}'), false)
  UNION ALL
  SELECT event_name, p.key, 'non_snake_key' FROM (SELECT event_name, unnest(event_params) AS p FROM app_events)
  WHERE regexp_matches(p.key, '[^a-z0-9_]')
)
SELECT event_name, param_key, kind, count(*) AS violations FROM k GROUP BY event_name, param_key, kind
