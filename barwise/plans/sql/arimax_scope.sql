WITH std AS (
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
fl AS (
    SELECT asset_id, asset_class,
           CASE WHEN date_diff('microsecond', lag(date) OVER (PARTITION BY asset_id ORDER BY date), date)
                     > 30 * 60000000 THEN 1 ELSE 0 END AS gap_flag
    FROM bars15
)
SELECT asset_id, asset_class, asset_class IN ('index', 'stock', 'forex') AS in_scope,
       CASE WHEN asset_class IN ('index', 'stock', 'forex') THEN 'pending' ELSE 'skipped' END AS status,
       CASE WHEN asset_class NOT IN ('index', 'stock', 'forex') THEN 'excluded_by_scope' END AS reason,
       count(*) AS n_rows_total,
       CASE WHEN asset_class IN ('index', 'stock', 'forex') THEN avg(gap_flag) END AS regime_rate
FROM fl GROUP BY asset_id, asset_class
