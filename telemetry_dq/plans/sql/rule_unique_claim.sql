-- Rule U-02: every row after the first of its key (whole table) is a repeat, charged to its group.
WITH r AS (
  SELECT event_date, platform, event_name, event_timestamp, received_at, (list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value AS k, coalesce((list_filter(event_params, lambda p: p.key = 'claim_id'))[1].value.string_value, '') <> '' AS keyed
  FROM app_events WHERE event_name = 'claim_submitted'
), n AS (
  SELECT *, CASE WHEN keyed THEN row_number() OVER (PARTITION BY k ORDER BY event_timestamp, received_at, platform NULLS FIRST) END AS rn
  FROM r
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE rn > 1) AS anomaly_count
  FROM n GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'U-02' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P0' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN rate > 0 THEN 'CRITICAL' WHEN false THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
