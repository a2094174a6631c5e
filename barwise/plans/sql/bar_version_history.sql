WITH keyed AS (
    SELECT bar_id, nullif(trim(asset_id, E' \t\n\x0b\f\r'), '') AS asset_id, date, ingested_at,
           batch_id IN (SELECT batch_id FROM feed_batches WHERE replaces_batch_id IS NOT NULL) AS again,
           CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(high) THEN high END AS high,
           CASE WHEN NOT isnan(low) THEN low END AS low, CASE WHEN NOT isnan(close) THEN close END AS close,
           CASE WHEN NOT isnan(volume) THEN volume END AS volume
    FROM bars
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY asset_id, date, open, high, low, close, volume ORDER BY ingested_at, bar_id) AS occurrence
    FROM keyed WHERE asset_id IS NOT NULL AND date IS NOT NULL
), arrived AS (
    SELECT * FROM numbered WHERE NOT again OR occurrence = 1
    QUALIFY row_number() OVER (PARTITION BY asset_id, date, ingested_at ORDER BY bar_id DESC) = 1
), compared AS (
    SELECT *, row(open, high, low, close, volume) AS bar_values, lag(row(open, high, low, close, volume)) OVER same AS before, row_number() OVER same AS n
    FROM arrived WINDOW same AS (PARTITION BY asset_id, date ORDER BY ingested_at)
)
SELECT asset_id, date, row_number() OVER same AS version, open, high, low, close, volume, ingested_at AS valid_from,
       lead(ingested_at) OVER same AS valid_to, lead(ingested_at) OVER same IS NULL AS is_current
FROM compared WHERE n = 1 OR bar_values IS DISTINCT FROM before
WINDOW same AS (PARTITION BY asset_id, date ORDER BY ingested_at)
