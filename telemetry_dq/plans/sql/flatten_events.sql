-- Common parameters lifted into typed columns (first entry, exact slot).
SELECT event_date, event_timestamp, make_timestamp(event_timestamp) AS event_ts, event_name, user_pseudo_id,
       platform, app_info.version AS app_version, received_at,
       (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value AS user_id, (list_filter(event_params, lambda p: p.key = 'session_id'))[1].value.string_value AS session_id, (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS claim_id,
       (list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.string_value AS claim_type, (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value AS transaction_id, (list_filter(event_params, lambda p: p.key = 'currency'))[1].value.string_value AS currency,
       (list_filter(event_params, lambda p: p.key = 'payment_method'))[1].value.string_value AS payment_method, (list_filter(event_params, lambda p: p.key = 'environment'))[1].value.string_value AS environment,
       (list_filter(event_params, lambda p: p.key = 'step_index'))[1].value.int_value AS step_index, (list_filter(event_params, lambda p: p.key = 'amount'))[1].value.double_value AS amount
FROM app_events
