WITH seen AS (
    SELECT DISTINCT nullif(trim(asset_id, E' \t\n\x0b\f\r'), '') AS asset_id, date FROM bars
), gaps AS (
    SELECT asset_id, lag(date) OVER (PARTITION BY asset_id ORDER BY date) AS previous_date, date
    FROM seen WHERE asset_id IS NOT NULL AND date IS NOT NULL
    QUALIFY date - previous_date > INTERVAL 5 MINUTE
), marks AS (
    SELECT asset_id, date, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, previous_date) + INTERVAL 5 MINUTE, date - INTERVAL 1 MICROSECOND, INTERVAL 5 MINUTE)) AS mark
    FROM gaps
), missing AS (
    SELECT m.asset_id, m.date, count(DISTINCT mark) AS n
    FROM marks m JOIN trading_sessions s ON s.asset_id = m.asset_id AND s.opens_at <= mark AND mark < s.closes_at
    GROUP BY ALL
)
SELECT g.asset_id, previous_date, g.date, date_diff('microsecond', previous_date, g.date) / 60000000.0 AS gap_minutes, coalesce(n, 0) AS n_missing_bars,
       CASE WHEN n > 0 THEN 'missing_bars'
            WHEN NOT EXISTS (SELECT 1 FROM trading_sessions s WHERE s.asset_id = g.asset_id AND opens_at IS NOT NULL AND closes_at IS NOT NULL)
              OR EXISTS (SELECT 1 FROM trading_sessions s WHERE s.asset_id = g.asset_id AND holiday IS NULL AND (opens_at IS NULL OR closes_at IS NULL)
                         AND session_date BETWEEN CAST(previous_date AS DATE) AND CAST(g.date AS DATE)) THEN 'unknown_hours'
            WHEN EXISTS (SELECT 1 FROM trading_sessions s WHERE s.asset_id = g.asset_id AND holiday IS NOT NULL
                         AND session_date > CAST(previous_date AS DATE) AND session_date < CAST(g.date AS DATE)) THEN 'holiday'
            ELSE 'session_break' END AS cause
FROM gaps g LEFT JOIN missing m ON m.asset_id = g.asset_id AND m.date = g.date
