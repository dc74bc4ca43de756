-- Quality figures of 2025-09-01..21 against 2025-09-22..10-12 per platform.
WITH r AS (
  SELECT *, upper(platform) AS plat,
         CASE WHEN event_date BETWEEN DATE '2025-09-01' AND DATE '2025-09-21' THEN 'before'
              WHEN event_date BETWEEN DATE '2025-09-22' AND DATE '2025-10-12' THEN 'after' END AS period
  FROM app_events WHERE upper(platform) IN ('IOS', 'ANDROID')
), w AS (SELECT *, (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS cid FROM r WHERE period IS NOT NULL),
g AS (
  SELECT period, plat,
    count(*) FILTER (WHERE event_name = 'payment_completed') AS pay,
    count(*) FILTER (WHERE event_name = 'payment_completed' AND coalesce((list_filter(event_params, lambda p: p.key = 'transaction_id'))[1].value.string_value, '') = '') AS pay_b,
    count(*) FILTER (WHERE event_name IN ('payment_completed', 'claim_submitted', 'login_success', 'signup_completed')) AS k,
    count(*) FILTER (WHERE event_name IN ('payment_completed', 'claim_submitted', 'login_success', 'signup_completed')
                     AND coalesce((list_filter(event_params, lambda p: p.key = 'user_id'))[1].value.string_value, '') = '') AS k_b,
    count(*) FILTER (WHERE event_name = 'claim_submitted' AND coalesce(cid, '') <> '') AS clm,
    count(DISTINCT CASE WHEN event_name = 'claim_submitted' AND coalesce(cid, '') <> '' THEN cid END) AS clm_k,
    count(DISTINCT CASE WHEN regexp_matches(event_name, '[^a-z0-9_]') OR event_name IN ('submit_claim', 'notif_clicked',
          'documentUploaded', 'payment_screen_view', 'user_registered', 'step_done') THEN event_name END) AS bad
  FROM w GROUP BY period, plat
), cat AS (
  SELECT event_name, unnest(list_transform(platforms, lambda x: upper(x))) AS cp FROM event_catalog WHERE NOT deprecated
), seen AS (SELECT DISTINCT period, plat, event_name FROM w),
cov AS (
  SELECT g.period, g.plat, count(*) AS listed, count(s.event_name) AS seen
  FROM g JOIN cat ON cat.cp = g.plat
  LEFT JOIN seen s ON s.period = g.period AND s.plat = g.plat AND s.event_name = cat.event_name
  GROUP BY g.period, g.plat
), j AS (SELECT * FROM g LEFT JOIN cov USING (period, plat))
SELECT period, plat AS platform, 'transaction_id_null_pct' AS metric, 100.0::DOUBLE * pay_b / nullif(pay, 0) AS value FROM j
UNION ALL SELECT period, plat, 'user_id_null_pct', 100.0::DOUBLE * k_b / nullif(k, 0) FROM j
UNION ALL SELECT period, plat, 'claim_duplication_pct', 100.0::DOUBLE * (clm - clm_k) / nullif(clm, 0) FROM j
UNION ALL SELECT period, plat, 'bad_name_count', bad::DOUBLE FROM j
UNION ALL SELECT period, plat, 'catalog_coverage_pct', 100.0::DOUBLE * seen / nullif(listed, 0) FROM j
