-- Consent events without a consent source, per date and event (OK rows kept).
WITH g AS (
  SELECT event_date, event_name, count(*) AS total,
         count(*) FILTER (WHERE coalesce((list_filter(event_params, lambda p: p.key = 'consent_source'))[1].value.string_value, '') = '') AS anomaly_count
  FROM app_events WHERE event_name IN ('consent_granted', 'consent_declined', 'consent_updated')
  GROUP BY event_date, event_name
)
SELECT event_date, event_name, total, anomaly_count,
       sign(100.0::DOUBLE * anomaly_count / total) * floor(abs(100.0::DOUBLE * anomaly_count / total) * 100 + 0.5) / 100 AS anomaly_rate_pct,
       'P1' AS priority, CASE WHEN anomaly_count > 0 THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM g
