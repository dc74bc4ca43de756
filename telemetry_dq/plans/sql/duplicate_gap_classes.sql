-- Repeated conversions by the gap to the previous copy of the same key.
WITH r AS (
  SELECT event_date, platform, event_name, event_timestamp, received_at,
         CASE WHEN event_name = 'payment_completed' THEN (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value ELSE (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value END AS k
  FROM app_events WHERE event_name IN ('payment_completed', 'claim_submitted')
), l AS (
  SELECT *, lag(event_timestamp) OVER (PARTITION BY event_name, k ORDER BY event_timestamp, received_at) AS prev
  FROM r WHERE coalesce(k, '') <> ''
), c AS (
  SELECT *, (event_timestamp - prev) / 1e6 AS gap FROM l WHERE prev IS NOT NULL
)
SELECT event_date, platform, event_name,
       CASE WHEN gap < 1 THEN 'callback_race' WHEN gap <= 30 THEN 'double_tap' ELSE 'retry_or_recreation' END AS gap_class,
       count(*) AS repeats, count(DISTINCT k) AS keys
FROM c GROUP BY ALL
