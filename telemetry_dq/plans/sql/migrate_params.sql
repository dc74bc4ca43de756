-- Deprecated parameter keys renamed inside the bag; an existing new key wins.
WITH canon AS (SELECT * FROM app_events), m1 AS (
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
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, platform, app_info, event_params, received_at FROM clean
