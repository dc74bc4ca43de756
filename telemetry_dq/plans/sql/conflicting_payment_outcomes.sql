-- Transactions with both completed and failed payment events.
WITH r AS (
  SELECT event_name, event_timestamp, (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value AS transaction_id FROM app_events
  WHERE event_name IN ('payment_completed', 'payment_failed')
), g AS (
  SELECT transaction_id,
         count(*) FILTER (WHERE event_name = 'payment_completed') AS completed_events,
         count(*) FILTER (WHERE event_name = 'payment_failed') AS failed_events,
         min(event_timestamp) FILTER (WHERE event_name = 'payment_completed') AS first_completed_ts,
         min(event_timestamp) FILTER (WHERE event_name = 'payment_failed') AS first_failed_ts
  FROM r WHERE coalesce(transaction_id, '') <> '' GROUP BY transaction_id
)
SELECT *, first_failed_ts < first_completed_ts AS failed_first FROM g
WHERE completed_events > 0 AND failed_events > 0
