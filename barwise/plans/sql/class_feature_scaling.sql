WITH RECURSIVE std AS (
    SELECT bar_id,
           NULLIF(regexp_replace(asset_id, '^\s+|\s+$', '', 'g'), '') AS asset_id,
           date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
    FROM bars
),
kept AS (
    SELECT * FROM std
    WHERE asset_id IS NOT NULL AND date IS NOT NULL
      AND asset_id NOT IN (SELECT asset_id FROM asset_exclusions)
),
dedup AS (
    SELECT min(bar_id) AS bar_id, asset_id, date, open, high, low, close, volume
    FROM kept GROUP BY asset_id, date, open, high, low, close, volume
),
binned AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, date) AS bin FROM dedup
),
agg AS (
    SELECT asset_id, bin AS date,
           first(open ORDER BY date, bar_id) FILTER (WHERE open IS NOT NULL) AS open,
           max(high) AS high,
           min(low) AS low,
           last(close ORDER BY date, bar_id) FILTER (WHERE close IS NOT NULL) AS close,
           coalesce(sum(volume), 0.0) AS volume
    FROM binned GROUP BY asset_id, bin
),
bars15 AS (
    SELECT a.asset_id, coalesce(i.asset_class, 'unknown') AS asset_class, a.date,
           a.open, a.high, a.low, a.close, a.volume
    FROM agg a LEFT JOIN instruments i ON a.asset_id = i.asset_id
    WHERE a.open IS NOT NULL AND a.close IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY date) AS rn FROM bars15
),
ema(asset_id, rn, e12, e26, sig) AS (
    SELECT asset_id, rn, close, close, 0.0::DOUBLE FROM numbered WHERE rn = 1
    UNION ALL
    SELECT n.asset_id, n.rn,
           (1.0 - 2.0 / 13.0) * e.e12 + (2.0 / 13.0) * n.close,
           (1.0 - 2.0 / 27.0) * e.e26 + (2.0 / 27.0) * n.close,
           (1.0 - 2.0 / 10.0) * e.sig + (2.0 / 10.0) * (((1.0 - 2.0 / 13.0) * e.e12 + (2.0 / 13.0) * n.close)
                                                       - ((1.0 - 2.0 / 27.0) * e.e26 + (2.0 / 27.0) * n.close))
    FROM ema e JOIN numbered n ON n.asset_id = e.asset_id AND n.rn = e.rn + 1
),
macd AS (
    SELECT n.asset_id, n.asset_class, n.date, n.open, n.high, n.low, n.close, n.volume,
           e.e12 AS ema12, e.e26 AS ema26, e.e12 - e.e26 AS macd, e.sig AS macd_signal,
           (e.e12 - e.e26) - e.sig AS macd_hist
    FROM numbered n JOIN ema e ON n.asset_id = e.asset_id AND n.rn = e.rn
),
md AS (
    SELECT asset_id, asset_class, date, macd, ema12, ema26,
           lag(macd, 1) OVER w AS macd_lag1, lag(macd, 2) OVER w AS macd_lag2, lag(macd, 3) OVER w AS macd_lag3,
           CASE WHEN date_diff('microsecond', lag(date) OVER w, date) > 30 * 60000000 THEN 1 ELSE 0 END AS gap_flag,
           lead(date, 15) OVER w AS target_date, lead(macd, 15) OVER w AS target_macd
    FROM macd WINDOW w AS (PARTITION BY asset_id ORDER BY date)
),
design AS (
    SELECT * FROM md
    WHERE macd IS NOT NULL AND ema12 IS NOT NULL AND ema26 IS NOT NULL AND macd_lag1 IS NOT NULL
      AND macd_lag2 IS NOT NULL AND macd_lag3 IS NOT NULL AND target_macd IS NOT NULL
),
purged_pd AS (SELECT asset_class, date, count(*) AS c FROM design GROUP BY asset_class, date),
purged_cum AS (
    SELECT *, sum(c) OVER (PARTITION BY asset_class ORDER BY date ROWS UNBOUNDED PRECEDING) AS cum,
           sum(c) OVER (PARTITION BY asset_class) AS n
    FROM purged_pd
),
purged_cut AS (
    SELECT asset_class, min(date) AS cutoff_date FROM purged_cum
    WHERE cum >= greatest(1, floor(n::DOUBLE * 0.8::DOUBLE)) GROUP BY asset_class
),
purged AS (
    SELECT s.*, c.cutoff_date,
           CASE WHEN s.date <= c.cutoff_date AND s.target_date <= c.cutoff_date THEN 'train'
                WHEN s.date > c.cutoff_date THEN 'test' ELSE 'gap' END AS split
    FROM design s JOIN purged_cut c ON s.asset_class = c.asset_class
),
tr AS (SELECT * FROM purged WHERE split = 'train'),
feats AS (
    SELECT asset_class, 'ema12' AS feature, ema12 AS x FROM tr
    UNION ALL SELECT asset_class, 'ema26', ema26 FROM tr
    UNION ALL SELECT asset_class, 'macd_lag1', macd_lag1 FROM tr
    UNION ALL SELECT asset_class, 'macd_lag2', macd_lag2 FROM tr
    UNION ALL SELECT asset_class, 'macd_lag3', macd_lag3 FROM tr
    UNION ALL SELECT asset_class, 'gap_flag', gap_flag::DOUBLE FROM tr
)
SELECT asset_class, feature, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale, count(*) AS n_train_rows
FROM feats GROUP BY asset_class, feature
