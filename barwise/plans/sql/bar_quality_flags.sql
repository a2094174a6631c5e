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
grp AS (
    SELECT s.*,
           min(bar_id) OVER (PARTITION BY asset_id, date, open, high, low, close, volume) AS first_id,
           CASE WHEN asset_id IS NOT NULL AND date IS NOT NULL
                THEN count(*) OVER (PARTITION BY asset_id, date) END AS n_same_ts
    FROM std s
),
flags AS (
    SELECT g.bar_id, g.asset_id, coalesce(i.asset_class, 'unknown') AS asset_class,
           g.date, g.open, g.high, g.low, g.close, g.volume,
           g.bar_id <> g.first_id AS is_exact_duplicate,
           coalesce(g.n_same_ts > 1, false) AS is_duplicate_timestamp,
           (g.asset_id IS NULL OR g.date IS NULL OR g.open IS NULL OR g.high IS NULL
            OR g.low IS NULL OR g.close IS NULL OR g.volume IS NULL) AS has_missing_required,
           g.date IS NULL AS is_invalid_date,
           (coalesce(g.high < g.low, false)
            OR (g.open IS NOT NULL AND g.low IS NOT NULL AND g.high IS NOT NULL AND (g.open < g.low OR g.open > g.high))
            OR (g.close IS NOT NULL AND g.low IS NOT NULL AND g.high IS NOT NULL AND (g.close < g.low OR g.close > g.high))
           ) AS is_ohlc_invalid,
           coalesce(g.volume < 0, false) AS is_negative_volume,
           (g.asset_id IS NOT NULL AND i.asset_id IS NULL) AS is_unknown_asset
    FROM grp g LEFT JOIN instruments i ON g.asset_id = i.asset_id
)
SELECT bar_id, asset_id, asset_class, is_exact_duplicate, is_duplicate_timestamp, has_missing_required,
       is_invalid_date, is_ohlc_invalid, is_negative_volume, is_unknown_asset
FROM flags
