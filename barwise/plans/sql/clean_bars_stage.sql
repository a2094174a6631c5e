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
cleaned AS (
    SELECT bar_id, asset_id, asset_class, date, open, high, low, close, volume,
           CASE WHEN asset_id IS NOT NULL AND date IS NOT NULL THEN
               date_diff('microsecond',
                         lag(date) OVER (PARTITION BY asset_id, date IS NULL ORDER BY date, bar_id),
                         date) / 60000000.0
           END AS time_gap_minutes
    FROM classed
)
SELECT * FROM cleaned
