-- Distinct authenticated user ids in the events against the customer records.
WITH e AS (SELECT DISTINCT (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value AS k FROM app_events WHERE coalesce((list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value, '') <> ''),
c AS (SELECT DISTINCT user_id AS k FROM crm_users WHERE user_id IS NOT NULL),
g AS (SELECT (SELECT count(*) FROM e) AS event_users, (SELECT count(*) FROM c) AS crm_users,
             (SELECT count(*) FROM e JOIN c USING (k)) AS matched)
SELECT event_users, crm_users, matched, event_users - matched AS event_only, crm_users - matched AS crm_only,
       100.0::DOUBLE * matched / nullif(event_users, 0) AS match_rate_pct
FROM g
