-- Rule C-07, graded per date, platform and event over all rows (OK rows kept).
WITH r AS (
  SELECT event_date, platform, event_name, (coalesce((list_filter(event_params, lambda p: p.key = 'document_type'))[1].value.string_value, '') = '') IS TRUE AS failed
  FROM app_events WHERE event_name = 'document_uploaded'
), g AS (
  SELECT event_date, platform, event_name, count(*) AS total, count(*) FILTER (WHERE failed) AS anomaly_count
  FROM r GROUP BY event_date, platform, event_name
), p AS (SELECT *, 100.0::DOUBLE * anomaly_count / total AS rate FROM g)
SELECT 'C-07' AS check_id, event_date, platform, event_name, NULL::VARCHAR AS app_version, 'P2' AS priority,
       total, anomaly_count, sign(rate) * floor(abs(rate) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       CASE WHEN false THEN 'CRITICAL' WHEN rate > 3 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM p
