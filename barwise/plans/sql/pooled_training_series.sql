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
pos AS (
    SELECT asset_id, asset_class, date, macd,
           row_number() OVER (PARTITION BY asset_id ORDER BY date) - 1 AS i,
           count(*) OVER (PARTITION BY asset_id) AS n
    FROM macd
),
ts AS (
    SELECT *, greatest(least(greatest(floor(n::DOUBLE * 0.6::DOUBLE), 200), n - 15), 30)::BIGINT AS train_size FROM pos
),
zs AS (
    SELECT *, i < train_size AS is_train,
           avg(CASE WHEN i < train_size THEN macd END) OVER (PARTITION BY asset_id) AS train_mean,
           stddev_pop(CASE WHEN i < train_size THEN macd END) OVER (PARTITION BY asset_id) AS train_std,
           max(CASE WHEN i < train_size AND (macd IS NULL OR NOT isfinite(macd)) THEN 1 ELSE 0 END)
               OVER (PARTITION BY asset_id) AS train_bad
    FROM ts
),
z AS (SELECT *, (macd - train_mean) / train_std AS z FROM zs),
elig AS (
    SELECT asset_id, asset_class, max(n) AS n_rows, max(train_size) AS train_size,
           CASE WHEN max(n) < 265 THEN 'too_few_rows'
                WHEN max(train_bad) = 1 THEN 'non_finite_values_in_train'
                WHEN coalesce(max(train_std) < 1e-12, true) THEN 'near_constant_train_series'
                WHEN bool_or(z IS NULL OR NOT isfinite(z)) THEN 'non_finite_values_after_standardize'
           END AS reason
    FROM z GROUP BY asset_id, asset_class
),
tr AS (
    SELECT z.* FROM z JOIN elig e ON z.asset_id = e.asset_id WHERE e.reason IS NULL AND z.is_train
),
pre AS (
    SELECT asset_class, asset_id, count(*) AS len FROM tr GROUP BY asset_class, asset_id
    HAVING bool_and(z IS NOT NULL AND isfinite(z)) AND count(*) >= 30
),
off AS (
    SELECT asset_class, asset_id,
           coalesce(sum(len) OVER (PARTITION BY asset_class ORDER BY asset_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset_rows
    FROM pre
)
SELECT t.asset_class, (o.offset_rows + t.i)::BIGINT AS pos, t.asset_id, t.date, t.z
FROM tr t JOIN off o ON t.asset_id = o.asset_id
