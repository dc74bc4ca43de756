-- Completed-payment events against provider confirmations: early, without success, or no event.
WITH e AS (SELECT (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value AS transaction_id, min(event_timestamp) AS event_ts FROM app_events
           WHERE event_name = 'payment_completed' AND coalesce((list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value, '') <> '' GROUP BY 1),
b AS (SELECT transaction_id, min(epoch_us(confirmed_at)) FILTER (WHERE status = 'succeeded') AS success_ts,
             count(DISTINCT ledger_entry_id) FILTER (WHERE status IN ('failed', 'pending')) AS failures
      FROM payment_ledger GROUP BY transaction_id),
j AS (SELECT coalesce(e.transaction_id, b.transaction_id) AS transaction_id, event_ts, success_ts, coalesce(failures, 0) AS failures
      FROM e FULL OUTER JOIN b ON e.transaction_id = b.transaction_id)
SELECT transaction_id, event_ts, success_ts, failures,
       CASE WHEN event_ts IS NULL THEN 'no_event' WHEN success_ts IS NULL THEN 'no_success'
            WHEN event_ts < success_ts THEN 'early' ELSE 'ok' END AS verdict
FROM j WHERE event_ts IS NOT NULL OR success_ts IS NOT NULL
