-- QA verdict per conversion event: required keys, backend timing, user id, consent, and
-- no earlier copy of its key on the same device and session.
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
), req AS (
  SELECT event_name, list_sort(list(DISTINCT param_key)) AS keys FROM param_contracts
  WHERE required GROUP BY event_name
), conv AS (
  SELECT st.*, CASE WHEN st.event_name = 'payment_completed' THEN (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value ELSE (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value END AS business_key,
         (list_filter(event_params, lambda p: p.key = 'session_id'))[1].value.string_value AS session_id,
         list_sort(list_distinct(list_concat(coalesce(o.keys, []::VARCHAR[]), coalesce(x.keys, []::VARCHAR[])))) AS keys
  FROM st
  LEFT JOIN req o ON o.event_name = st.event_name AND o.event_name <> '*'
  LEFT JOIN req x ON x.event_name = '*'
  WHERE st.event_name IN ('payment_completed', 'claim_submitted')
), m AS (
  SELECT *, len(list_filter(keys, lambda k: NOT coalesce(
      ((list_filter(event_params, lambda p: p.key = k))[1].value.string_value IS NOT NULL
        AND (list_filter(event_params, lambda p: p.key = k))[1].value.string_value <> '')
      OR (list_filter(event_params, lambda p: p.key = k))[1].value.int_value IS NOT NULL
      OR (list_filter(event_params, lambda p: p.key = k))[1].value.double_value IS NOT NULL, false))) AS missing,
    row_number() OVER (PARTITION BY event_name, business_key, user_pseudo_id, session_id
                       ORDER BY event_timestamp, received_at) AS rn
  FROM conv
), v AS (
  SELECT 'payment_completed' AS vn, transaction_id AS vk, verdict FROM (WITH e AS (SELECT (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value AS transaction_id, min(event_timestamp) AS event_ts FROM app_events
           WHERE event_name = 'payment_completed' AND coalesce((list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value, '') <> '' GROUP BY 1),
b AS (SELECT transaction_id, min(epoch_us(confirmed_at)) FILTER (WHERE status = 'succeeded') AS success_ts,
             count(DISTINCT ledger_entry_id) FILTER (WHERE status IN ('failed', 'pending')) AS failures
      FROM payment_ledger GROUP BY transaction_id),
j AS (SELECT coalesce(e.transaction_id, b.transaction_id) AS transaction_id, event_ts, success_ts, coalesce(failures, 0) AS failures
      FROM e FULL OUTER JOIN b ON e.transaction_id = b.transaction_id)
SELECT transaction_id, event_ts, success_ts, failures,
       CASE WHEN event_ts IS NULL THEN 'no_event' WHEN success_ts IS NULL THEN 'no_success'
            WHEN event_ts < success_ts THEN 'early' ELSE 'ok' END AS verdict
FROM j WHERE event_ts IS NOT NULL OR success_ts IS NOT NULL)
  UNION ALL
  SELECT 'claim_submitted', claim_id, verdict FROM (WITH e AS (SELECT (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS claim_id, min(event_timestamp) AS event_ts FROM app_events
           WHERE event_name = 'claim_submitted' AND coalesce((list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value, '') <> '' GROUP BY 1),
b AS (SELECT claim_id, min(epoch_us(responded_at)) FILTER (WHERE http_status = 202) AS success_ts,
             count(*) FILTER (WHERE http_status <> 202) AS failures FROM claim_requests GROUP BY claim_id),
j AS (SELECT coalesce(e.claim_id, b.claim_id) AS claim_id, event_ts, success_ts, coalesce(failures, 0) AS failures
      FROM e FULL OUTER JOIN b ON e.claim_id = b.claim_id)
SELECT claim_id, event_ts, success_ts, failures,
       CASE WHEN event_ts IS NULL THEN 'no_event' WHEN success_ts IS NULL THEN 'no_success'
            WHEN event_ts < success_ts THEN 'early' ELSE 'ok' END AS verdict
FROM j WHERE event_ts IS NOT NULL OR success_ts IS NOT NULL)
), j AS (
  SELECT m.*, v.verdict FROM m LEFT JOIN v ON v.vn = m.event_name AND v.vk = m.business_key
), f AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id, received_at, business_key,
         missing = 0 AS required_ok,
         coalesce(business_key, '') <> '' AND coalesce(verdict = 'ok', false) AS timing_ok,
         coalesce((list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value, '') <> '' AS user_ok,
         consent_state = 'granted' AS consent_ok,
         coalesce(business_key, '') = '' OR rn = 1 AS unique_ok
  FROM j
)
SELECT *, required_ok AND timing_ok AND user_ok AND consent_ok AND unique_ok AS valid FROM f
