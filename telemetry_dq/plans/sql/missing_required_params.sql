-- Required contract keys of each event that are absent or empty.
WITH req AS (
  SELECT event_name, list_sort(list(DISTINCT param_key)) AS keys FROM param_contracts
  WHERE required GROUP BY event_name
), e AS (
  SELECT a.*, list_sort(list_distinct(list_concat(
           coalesce(o.keys, []::VARCHAR[]),
           CASE WHEN a.event_name NOT IN ('first_open', 'consent_granted', 'consent_declined', 'app_open', 'session_start', 'screen_view') THEN coalesce(st.keys, []::VARCHAR[]) ELSE []::VARCHAR[] END))) AS keys
  FROM app_events a
  LEFT JOIN req o ON o.event_name = a.event_name AND o.event_name <> '*'
  LEFT JOIN req st ON st.event_name = '*'
), m AS (
  SELECT *, list_filter(keys, lambda k: NOT coalesce(
      ((list_filter(event_params, lambda p: p.key = k))[1].value.string_value IS NOT NULL
        AND (list_filter(event_params, lambda p: p.key = k))[1].value.string_value <> '')
      OR (list_filter(event_params, lambda p: p.key = k))[1].value.int_value IS NOT NULL
      OR (list_filter(event_params, lambda p: p.key = k))[1].value.double_value IS NOT NULL, false)) AS missing_keys
  FROM e WHERE len(keys) > 0
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, received_at, missing_keys,
       len(missing_keys)::INTEGER AS missing_count
FROM m
