-- Daily claim submission events against distinct accepted claim requests.
WITH e AS (SELECT event_date, count(*) AS event_count FROM app_events WHERE event_name = 'claim_submitted' GROUP BY event_date),
l AS (SELECT CAST(responded_at AS DATE) AS event_date, count(DISTINCT claim_id) AS ledger_count
      FROM claim_requests WHERE http_status = 202 GROUP BY 1),
j AS (SELECT coalesce(e.event_date, l.event_date) AS event_date, coalesce(event_count, 0) AS event_count,
             coalesce(ledger_count, 0) AS ledger_count FROM e FULL OUTER JOIN l ON e.event_date = l.event_date)
SELECT event_date, event_count, ledger_count,
       100.0::DOUBLE * abs(event_count - ledger_count) / nullif(ledger_count, 0) AS gap_pct, 'P0' AS priority,
       CASE WHEN ledger_count > 0 AND 100 * abs(event_count - ledger_count) < 1 * ledger_count THEN 'OK' ELSE 'CRITICAL' END AS alert_status
FROM j
