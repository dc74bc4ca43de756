-- Distinct event transactions against distinct successful provider transactions.
WITH e AS (SELECT DISTINCT (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value AS k FROM app_events WHERE event_name = 'payment_completed' AND coalesce((list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value, '') <> ''),
l AS (SELECT DISTINCT transaction_id AS k FROM payment_ledger WHERE status = 'succeeded'),
g AS (SELECT (SELECT count(*) FROM e) AS event_keys, (SELECT count(*) FROM l) AS ledger_keys,
             (SELECT count(*) FROM e JOIN l USING (k)) AS matched)
SELECT event_keys, ledger_keys, matched, event_keys - matched AS event_only, ledger_keys - matched AS ledger_only,
       100.0::DOUBLE * matched / nullif(ledger_keys, 0) AS match_rate_pct,
       coalesce(100.0::DOUBLE * matched / nullif(ledger_keys, 0) > 99, false) AS passed
FROM g
