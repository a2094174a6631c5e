WITH counts AS (
    SELECT 'bar_id' AS column_name, count(*) FILTER (WHERE bar_id IS NULL) AS n_missing FROM bars
    UNION ALL
    SELECT 'asset_id' AS column_name, count(*) FILTER (WHERE asset_id IS NULL OR regexp_replace(asset_id, '^\s+|\s+$', '', 'g') = '') AS n_missing FROM bars
    UNION ALL
    SELECT 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS n_missing FROM bars
    UNION ALL
    SELECT 'open' AS column_name, count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS n_missing FROM bars
    UNION ALL
    SELECT 'high' AS column_name, count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS n_missing FROM bars
    UNION ALL
    SELECT 'low' AS column_name, count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS n_missing FROM bars
    UNION ALL
    SELECT 'close' AS column_name, count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS n_missing FROM bars
    UNION ALL
    SELECT 'volume' AS column_name, count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS n_missing FROM bars
    UNION ALL
    SELECT 'feed' AS column_name, count(*) FILTER (WHERE feed IS NULL) AS n_missing FROM bars
    UNION ALL
    SELECT 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL) AS n_missing FROM bars
    UNION ALL
    SELECT 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS n_missing FROM bars
    UNION ALL
    SELECT 'note' AS column_name, count(*) FILTER (WHERE note IS NULL) AS n_missing FROM bars
)
SELECT column_name, n_missing,
       round(100.0 * n_missing / (SELECT count(*) FROM bars), 4) AS pct_missing
FROM counts
ORDER BY n_missing DESC, column_name ASC
