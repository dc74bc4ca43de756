-- Claim submissions: required identifiers, document flag, then consent.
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
  SELECT *, list_filter([CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.double_value IS NOT NULL, false) THEN 'user_id' END,
                         CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.double_value IS NOT NULL, false) THEN 'claim_id' END,
                         CASE WHEN NOT coalesce(((list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.string_value IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.string_value <> '') OR (list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.int_value IS NOT NULL OR (list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.double_value IS NOT NULL, false) THEN 'claim_type' END], lambda k: k IS NOT NULL) AS absent
  FROM st WHERE event_name = 'claim_submitted'
), r AS (
  SELECT *, CASE WHEN len(absent) > 0 THEN 'missing:' || array_to_string(absent, ',')
                 WHEN consent_state <> 'granted' THEN 'no_consent' END AS reject_reason
  FROM c
)
SELECT event_date, event_timestamp, user_pseudo_id, received_at,
       (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS claim_id,
       CASE WHEN coalesce((list_filter(event_params, lambda p: p.key = 'has_documents'))[1].value.string_value, '') IN ('', 'false')
            THEN 'false' ELSE 'true' END AS has_documents,
       reject_reason IS NULL AS accepted, reject_reason
FROM r
