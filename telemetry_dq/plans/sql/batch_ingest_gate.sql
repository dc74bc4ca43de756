-- Every event gated as the tracker would: required keys, amount, then consent.
WITH facts AS (
  SELECT user_pseudo_id, t, CASE WHEN bool_or(v = 'denied') THEN 'denied' ELSE 'granted' END AS v
  FROM (
    SELECT user_pseudo_id, event_timestamp AS t,
           CASE WHEN event_name = 'consent_granted' THEN 'granted'
                WHEN event_name = 'consent_declined' THEN 'denied'
                WHEN event_name = 'consent_updated'
                     AND (list_filter(event_params, lambda p: p.key = 'consent_analytics'))[1].value.string_value IN ('granted', 'denied')
                THEN (list_filter(event_params, lambda p: p.key = 'consent_analytics'))[1].value.string_value END AS v
    FROM app_events WHERE user_pseudo_id IS NOT NULL
    UNION ALL
    SELECT user_pseudo_id, epoch_us(changed_at) AS t, consent_analytics AS v FROM consent_records
  ) WHERE v IS NOT NULL GROUP BY user_pseudo_id, t
), st AS (
  SELECT e.*, coalesce(f.v, 'unknown') AS consent_state
  FROM app_events e ASOF LEFT JOIN facts f
    ON e.user_pseudo_id = f.user_pseudo_id AND e.event_timestamp >= f.t
), c AS (
  SELECT *, list_filter([CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.double_value IS NOT NULL, false) THEN 'user_id' END, CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.double_value IS NOT NULL, false) THEN 'claim_id' END, CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.double_value IS NOT NULL, false) THEN 'claim_type' END], lambda k: k IS NOT NULL) AS ca,
         list_filter([CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.double_value IS NOT NULL, false) THEN 'user_id' END, CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.double_value IS NOT NULL, false) THEN 'transaction_id' END, CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'amount'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'amount'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'amount'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'amount'))[1].value.double_value IS NOT NULL, false) THEN 'amount' END, CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'currency'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'currency'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'currency'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'currency'))[1].value.double_value IS NOT NULL, false) THEN 'currency' END, CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'payment_method'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'payment_method'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'payment_method'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'payment_method'))[1].value.double_value IS NOT NULL, false) THEN 'payment_method' END], lambda k: k IS NOT NULL) AS pa,
         coalesce((list_filter(event_params, lambda p: p.key = 'amount'))[1].value.double_value, (list_filter(event_params, lambda p: p.key = 'amount'))[1].value.int_value::DOUBLE) AS amt
  FROM st
), r AS (
  SELECT *, CASE
    WHEN event_name = 'claim_submitted' THEN
      CASE WHEN len(ca) > 0 THEN 'missing:' || array_to_string(ca, ',')
                 WHEN consent_state <> 'granted' THEN 'no_consent' END
    WHEN event_name = 'payment_completed' THEN
      CASE WHEN len(pa) > 0 THEN 'missing:' || array_to_string(pa, ',')
           WHEN amt IS NULL OR isnan(amt) OR amt <= 0 THEN 'invalid_amount'
                 WHEN consent_state <> 'granted' THEN 'no_consent' END
    ELSE CASE WHEN event_name NOT IN ('first_open', 'consent_granted', 'consent_declined', 'app_open', 'session_start', 'screen_view') AND consent_state <> 'granted' THEN 'no_consent' END END AS reject_reason
  FROM c
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, received_at, reject_reason IS NULL AS accepted, reject_reason
FROM r
