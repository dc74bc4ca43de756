-- Claim submissions against the claims service: early, without acceptance, or no event.
WITH e AS (SELECT (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS claim_id, min(event_timestamp) AS event_ts FROM app_events
           WHERE event_name = 'claim_submitted' AND coalesce((list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value, '') <> '' GROUP BY 1),
b AS (SELECT claim_id, min(epoch_us(responded_at)) FILTER (WHERE http_status = 202) AS success_ts,
             count(*) FILTER (WHERE http_status <> 202) AS failures FROM claim_requests GROUP BY claim_id),
j AS (SELECT coalesce(e.claim_id, b.claim_id) AS claim_id, event_ts, success_ts, coalesce(failures, 0) AS failures
      FROM e FULL OUTER JOIN b ON e.claim_id = b.claim_id)
SELECT claim_id, event_ts, success_ts, failures,
       CASE WHEN event_ts IS NULL THEN 'no_event' WHEN success_ts IS NULL THEN 'no_success'
            WHEN event_ts < success_ts THEN 'early' ELSE 'ok' END AS verdict
FROM j WHERE event_ts IS NOT NULL OR success_ts IS NOT NULL
