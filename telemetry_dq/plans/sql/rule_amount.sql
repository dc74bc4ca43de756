-- Rule C-04, graded per date, platform and event over all rows (OK rows kept).
WITH r AS (
  SELECT event_date, platform, event_name, ((list_filter(event_params, lambda p: p.key = 'amount'))[1].value.double_value IS NULL OR isnan((list_filter(event_params, lambda p: p.key = 'amount'))[1].value.double_value) OR (list_filter(event_params, lambda p: p.key = 'amount'))[1].value.double_value <= 0) IS TRUE AS failed
  FROM app_events WHERE event_name = 'payment_completed'
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'C-04' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P0' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN rate > 0 THEN 'CRITICAL' WHEN false THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
