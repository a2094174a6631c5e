WITH typed AS (
    SELECT upload_row_id, file_name,
           NULLIF(regexp_replace(asset_id, '^\s+|\s+$', '', 'g'), '') AS asset_id,
           CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%dT%H:%M')
                WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d %H:%M')
                WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%g')
           END AS date,
           CASE WHEN regexp_full_match(replace(regexp_replace(open, '^\s+|\s+$', '', 'g'), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(replace(regexp_replace(open, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(regexp_replace(open, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(replace(regexp_replace(high, '^\s+|\s+$', '', 'g'), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(replace(regexp_replace(high, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(regexp_replace(high, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(replace(regexp_replace(low, '^\s+|\s+$', '', 'g'), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(replace(regexp_replace(low, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(regexp_replace(low, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(replace(regexp_replace(close, '^\s+|\s+$', '', 'g'), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(replace(regexp_replace(close, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(regexp_replace(close, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(replace(regexp_replace(volume, '^\s+|\s+$', '', 'g'), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(replace(regexp_replace(volume, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE)) THEN TRY_CAST(replace(regexp_replace(volume, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) END AS volume
    FROM bar_uploads
),
dedup AS (
    SELECT min(upload_row_id) AS upload_row_id, asset_id, date, open, high, low, close, volume
    FROM typed GROUP BY asset_id, date, open, high, low, close, volume
),
classed AS (
    SELECT d.*, coalesce(i.asset_class, 'unknown') AS asset_class
    FROM dedup d LEFT JOIN instruments i ON d.asset_id = i.asset_id
)
SELECT upload_row_id, asset_id, asset_class, date, open, high, low, close, volume,
       CASE WHEN asset_id IS NOT NULL AND date IS NOT NULL THEN
           date_diff('microsecond',
                     lag(date) OVER (PARTITION BY asset_id, date IS NULL ORDER BY date, upload_row_id),
                     date) / 60000000.0
       END AS time_gap_minutes
FROM classed
