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
counts AS (
    SELECT asset_id, count(*) AS n_rows FROM std
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM instruments)
    GROUP BY asset_id
)
SELECT row_number() OVER (ORDER BY n_rows DESC, asset_id ASC) AS rank, asset_id, n_rows
FROM counts
ORDER BY rank
LIMIT 20
