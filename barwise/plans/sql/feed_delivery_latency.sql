WITH timed AS (
    SELECT feed, CAST(ingested_at AS DATE) AS delivery_day, batch_id, r.batch_id IS NOT NULL AS again,
           CASE WHEN r.batch_id IS NULL THEN date_diff('microsecond', date, ingested_at) / 60000000.0 END AS late
    FROM bars LEFT JOIN (SELECT DISTINCT batch_id FROM feed_batches WHERE replaces_batch_id IS NOT NULL) r USING (batch_id)
)
SELECT feed, delivery_day, count(*) AS n_rows, count(*) FILTER (again) AS n_reload_rows,
       count(DISTINCT batch_id) FILTER (again) AS n_reload_batches, count(late) AS n_timed_rows, avg(late) AS avg_late_minutes,
       quantile_disc(late, 0.5) AS median_late_minutes, quantile_disc(late, 0.95) AS p95_late_minutes, max(late) AS max_late_minutes
FROM timed GROUP BY feed, delivery_day
