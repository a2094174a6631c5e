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
dedup AS (
    SELECT min(bar_id) AS bar_id, asset_id, date, open, high, low, close, volume
    FROM std GROUP BY asset_id, date, open, high, low, close, volume
),
classed AS (
    SELECT d.*, coalesce(i.asset_class, 'unknown') AS asset_class
    FROM dedup d LEFT JOIN instruments i ON d.asset_id = i.asset_id
),
kept AS (
    SELECT * FROM classed
    WHERE asset_id IS NULL OR asset_id NOT IN (SELECT asset_id FROM asset_exclusions)
),
gapped AS (
    SELECT *,
           CASE WHEN asset_id IS NOT NULL AND date IS NOT NULL THEN
               date_diff('microsecond',
                         lag(date) OVER (PARTITION BY asset_id, date IS NULL ORDER BY date, bar_id),
                         date) / 60000000.0
           END AS time_gap_minutes,
           count(*) OVER (PARTITION BY asset_id, date) AS n_same_ts
    FROM kept
),
validated AS (
    SELECT bar_id, asset_id, asset_class, date, open, high, low, close, volume, time_gap_minutes,
           coalesce(time_gap_minutes > 60, false) AS is_abnormal_gap,
           (coalesce(high < low, false) OR coalesce(open < low, false) OR coalesce(open > high, false)
            OR coalesce(close < low, false) OR coalesce(close > high, false)) AS is_price_violation,
           n_same_ts > 1 AS is_duplicate_timestamp,
           (asset_id IS NULL OR date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
            OR close IS NULL OR volume IS NULL) AS has_missing
    FROM gapped
),
report AS (
    SELECT asset_id, asset_class,
           count(*) AS total_rows,
           count(*) FILTER (WHERE is_abnormal_gap) AS n_abnormal_gaps,
           count(*) FILTER (WHERE is_price_violation) AS n_price_violations,
           count(*) FILTER (WHERE is_duplicate_timestamp) AS n_duplicated_timestamps,
           sum((asset_class IS NULL)::INT + (date IS NULL)::INT + (open IS NULL)::INT + (high IS NULL)::INT
               + (low IS NULL)::INT + (close IS NULL)::INT + (volume IS NULL)::INT
               + (time_gap_minutes IS NULL)::INT) AS n_missing_values
    FROM validated WHERE asset_id IS NOT NULL
    GROUP BY asset_id, asset_class
)
SELECT row_number() OVER (ORDER BY n_abnormal_gaps DESC, asset_id ASC) AS rank,
       asset_id, asset_class, n_abnormal_gaps
FROM report ORDER BY rank LIMIT 20
