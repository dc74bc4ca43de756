-- Days of D-7..D-1 with completed payments more than 15% below the mean of the 7 days before.
WITH dates AS (SELECT CAST(unnest(generate_series(DATE '2025-08-30', DATE '2025-10-12', INTERVAL 1 DAY)) AS DATE) AS event_date),
c AS (SELECT event_date, count(*) AS n FROM app_events WHERE event_name = 'payment_completed'
      AND event_date BETWEEN DATE '2025-08-30' AND DATE '2025-10-12' GROUP BY event_date),
f AS (SELECT dates.event_date, coalesce(c.n, 0) AS daily_count FROM dates LEFT JOIN c USING (event_date)),
w AS (SELECT *, sum(daily_count) OVER (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS s7 FROM f)
SELECT event_date, daily_count, s7 / 7.0::DOUBLE AS rolling_avg_7d,
       100.0::DOUBLE * (s7 / 7.0::DOUBLE - daily_count) / (s7 / 7.0::DOUBLE) AS drop_pct, 'P0' AS priority
FROM w WHERE event_date >= DATE '2025-10-06' AND s7 > 0 AND daily_count * 700 < s7 * 85
