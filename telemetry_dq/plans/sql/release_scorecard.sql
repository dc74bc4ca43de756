-- Post-release checks over the 48 hours after build 4.14.1 reached Android.
WITH t AS (
  SELECT epoch_us(min(released_at)) AS t0 FROM app_releases WHERE app_version = '4.14.1' AND upper(platform) = 'ANDROID'
), sc AS (
  SELECT e.*, t.t0 FROM app_events e CROSS JOIN t
  WHERE e.event_timestamp >= t.t0 - 30 * 86400000000 AND e.event_timestamp < t.t0 + 48 * 3600000000
), w AS (SELECT *, (list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value AS tx, (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS cid FROM sc WHERE event_timestamp >= t0),
a AS (
  SELECT count(*) FILTER (WHERE event_name = 'payment_completed') AS pay,
         count(*) FILTER (WHERE event_name = 'payment_completed' AND coalesce(tx, '') = '') AS pay_b,
         count(*) FILTER (WHERE event_name = 'claim_submitted') AS clm,
         count(*) FILTER (WHERE event_name = 'claim_submitted' AND coalesce(cid, '') = '') AS clm_b,
         count(*) FILTER (WHERE event_name = 'payment_completed' AND coalesce(tx, '') <> '')
           - count(DISTINCT CASE WHEN event_name = 'payment_completed' AND coalesce(tx, '') <> '' THEN tx END) AS dup_pay,
         count(*) FILTER (WHERE event_name = 'claim_submitted' AND coalesce(cid, '') <> '')
           - count(DISTINCT CASE WHEN event_name = 'claim_submitted' AND coalesce(cid, '') <> '' THEN cid END) AS dup_clm,
         count(*) FILTER (WHERE (list_filter(event_params, lambda p: p.key = 'environment'))[1].value.string_value IN ('debug', 'staging')) AS dbg
  FROM w
), pn AS (
  SELECT event_name,
         count(*) FILTER (WHERE event_timestamp < t0 AND upper(platform) = 'IOS') AS bi,
         count(*) FILTER (WHERE event_timestamp < t0 AND upper(platform) = 'ANDROID') AS ba,
         count(*) FILTER (WHERE event_timestamp >= t0 AND upper(platform) = 'IOS') AS wi,
         count(*) FILTER (WHERE event_timestamp >= t0 AND upper(platform) = 'ANDROID') AS wa
  FROM sc WHERE upper(platform) IN ('IOS', 'ANDROID') AND event_name NOT IN ('user_engagement', 'os_update', 'app_update')
  GROUP BY event_name
), par AS (
  SELECT max(CASE WHEN wa = 0 THEN 100.0::DOUBLE
                  ELSE 100.0::DOUBLE * abs(wi::DOUBLE / wa - bi::DOUBLE / nullif(ba, 0)) / nullif(bi::DOUBLE / nullif(ba, 0), 0) END) AS parity
  FROM pn WHERE bi + ba > 200
), c AS (
  SELECT 'transaction_id_null_pct' AS check_name, 100.0::DOUBLE * pay_b / nullif(pay, 0) AS value FROM a
  UNION ALL SELECT 'claim_id_null_pct', 100.0::DOUBLE * clm_b / nullif(clm, 0) FROM a
  UNION ALL SELECT 'duplicate_payments', dup_pay::DOUBLE FROM a
  UNION ALL SELECT 'duplicate_claims', dup_clm::DOUBLE FROM a
  UNION ALL SELECT 'debug_events', dbg::DOUBLE FROM a
  UNION ALL SELECT 'parity_drift_pct', parity FROM par
), p AS (
  SELECT check_name, value,
         CASE WHEN value IS NULL THEN true WHEN check_name = 'parity_drift_pct' THEN value < 30 ELSE value = 0 END AS passed
  FROM c
)
SELECT * FROM p UNION ALL SELECT 'overall', NULL::DOUBLE, bool_and(passed) FROM p
