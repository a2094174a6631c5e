WITH seen AS (
    SELECT DISTINCT nullif(trim(asset_id, E' \t\n\x0b\f\r'), '') AS asset_id, date FROM bars
), hourly AS (
    SELECT asset_id, CAST(date AS DATE) AS day, isodow(date) AS weekday, hour(date) AS hour, count(*) AS n
    FROM seen WHERE asset_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), possible AS (
    SELECT asset_id, isodow(day) AS weekday, count(*) AS n_possible_days
    FROM (SELECT asset_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM hourly GROUP BY asset_id) GROUP BY ALL
)
SELECT h.asset_id, coalesce(any_value(asset_class), 'unknown') AS asset_class, h.weekday, hour, sum(n) AS n_bars, count(*) AS n_days,
       any_value(n_possible_days) AS n_possible_days, count(*) / any_value(n_possible_days) AS day_share, max(n) AS max_bars
FROM hourly h JOIN possible p ON p.asset_id = h.asset_id AND p.weekday = h.weekday LEFT JOIN instruments i ON i.asset_id = h.asset_id
GROUP BY h.asset_id, h.weekday, hour
