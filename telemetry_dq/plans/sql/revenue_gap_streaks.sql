-- Runs of 3+ consecutive days with event revenue more than 2% off the provider's, per currency.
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
), pk AS (
  SELECT *, (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value AS tx FROM clean WHERE event_name = 'payment_completed'
), pr AS (
  SELECT *, row_number() OVER (PARTITION BY tx ORDER BY event_timestamp, received_at, user_pseudo_id NULLS FIRST, platform NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY tx) AS event_count
  FROM pk WHERE coalesce(tx, '') <> ''
), facts AS (
  SELECT tx AS transaction_id, event_timestamp, event_date, user_pseudo_id, platform,
         (list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value AS user_id, (list_filter(event_params, lambda p: p.key = 'amount'))[1].value.double_value AS amount, (list_filter(event_params, lambda p: p.key = 'currency'))[1].value.string_value AS currency,
         (list_filter(event_params, lambda p: p.key = 'payment_method'))[1].value.string_value AS payment_method, (list_filter(event_params, lambda p: p.key = 'is_retry'))[1].value.string_value AS is_retry, event_count
  FROM pr WHERE rn = 1
), ev AS (
  SELECT event_date, currency,
         sum(TRY_CAST(sign(amount) * floor(abs(amount) * 100 + 0.5) / 100 AS DECIMAL(18, 2))) AS e
  FROM facts WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY event_date, currency
), led AS (
  SELECT CAST(confirmed_at AS DATE) AS event_date, currency, sum(amount) AS l
  FROM (SELECT DISTINCT ledger_entry_id, amount, currency, confirmed_at FROM payment_ledger WHERE status = 'succeeded')
  GROUP BY 1, 2
), j AS (
  SELECT coalesce(ev.event_date, led.event_date) AS event_date, coalesce(ev.currency, led.currency) AS currency,
         coalesce(e, 0) AS e, coalesce(l, 0) AS l
  FROM ev FULL OUTER JOIN led ON ev.event_date = led.event_date AND ev.currency IS NOT DISTINCT FROM led.currency
), bad AS (
  SELECT *, CASE WHEN l <> 0 THEN CAST(100 * abs(e - l) AS DOUBLE) / CAST(l AS DOUBLE) END AS gap FROM j
  WHERE (l = 0 AND e <> 0) OR (l <> 0 AND 100 * abs(e - l) > 2 * abs(l))
), isl AS (
  SELECT *, event_date - CAST(row_number() OVER (PARTITION BY currency ORDER BY event_date) AS INTEGER) AS grp FROM bad
)
SELECT currency, min(event_date) AS streak_start, max(event_date) AS streak_end, count(*)::INTEGER AS days,
       max(gap) AS max_gap_pct
FROM isl GROUP BY currency, grp HAVING count(*) >= 3
