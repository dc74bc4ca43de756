-- One row per claim: earliest claim submission after legacy renames.
WITH canon AS (
  SELECT a.* REPLACE (coalesce(r.replaced_by, a.event_name) AS event_name)
  FROM app_events a LEFT JOIN (SELECT event_name, replaced_by FROM event_catalog
                               WHERE deprecated AND replaced_by IS NOT NULL) r ON r.event_name = a.event_name
), m1 AS (
  SELECT * REPLACE (CASE WHEN len(list_filter(event_params, lambda p: p.key = 'user_id')) > 0
      THEN list_filter(event_params, lambda p: p.key IS DISTINCT FROM 'uid')
      ELSE list_transform(event_params, lambda p: CASE WHEN p.key = 'uid' THEN struct_pack(key := 'user_id', value := p.value) ELSE p END) END AS event_params)
  FROM canon
), m2 AS (
  SELECT * REPLACE (CASE WHEN len(list_filter(event_params, lambda p: p.key = 'transaction_id')) > 0
      THEN list_filter(event_params, lambda p: p.key IS DISTINCT FROM 'txn')
      ELSE list_transform(event_params, lambda p: CASE WHEN p.key = 'txn' THEN struct_pack(key := 'transaction_id', value := p.value) ELSE p END) END AS event_params)
  FROM m1
), m3 AS (
  SELECT * REPLACE (CASE WHEN len(list_filter(event_params, lambda p: p.key = 'step_index')) > 0
      THEN list_filter(event_params, lambda p: p.key IS DISTINCT FROM 'step')
      ELSE list_transform(event_params, lambda p: CASE WHEN p.key = 'step' THEN struct_pack(key := 'step_index', value := p.value) ELSE p END) END AS event_params)
  FROM m2
), clean AS (
  SELECT * REPLACE (CASE WHEN len(list_filter(event_params, lambda p: p.key = 'campaign_id')) > 0
      THEN list_filter(event_params, lambda p: p.key IS DISTINCT FROM 'notif_id')
      ELSE list_transform(event_params, lambda p: CASE WHEN p.key = 'notif_id' THEN struct_pack(key := 'campaign_id', value := p.value) ELSE p END) END AS event_params)
  FROM m3
), ck AS (
  SELECT *, (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS cid FROM clean WHERE event_name = 'claim_submitted'
), cr AS (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY event_timestamp, received_at, user_pseudo_id NULLS FIRST, platform NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY cid) AS event_count
  FROM ck WHERE coalesce(cid, '') <> ''
)
SELECT cid AS claim_id, event_timestamp, event_date, user_pseudo_id, platform, (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value AS user_id,
       (list_filter(event_params, lambda p: p.key = 'claim_type'))[1].value.string_value AS claim_type, (list_filter(event_params, lambda p: p.key = 'has_documents'))[1].value.string_value AS has_documents, app_info.version AS app_version, event_count
FROM cr WHERE rn = 1
