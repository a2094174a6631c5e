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
s14 AS (
    SELECT asset_id, asset_class, date, close, high, low,
           CASE WHEN count(high) OVER w = 14 THEN max(high) OVER w END AS high_14,
           CASE WHEN count(low) OVER w = 14 THEN min(low) OVER w END AS low_14
    FROM bars15
    WINDOW w AS (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
k AS (
    SELECT *, CASE WHEN high_14 = low_14 THEN 50.0
                   ELSE 100.0 * (close - low_14) / (high_14 - low_14) END AS stoch_k
    FROM s14
),
d AS (
    SELECT *, CASE WHEN count(stoch_k) OVER w = 3 THEN avg(stoch_k) OVER w END AS stoch_d
    FROM k WINDOW w AS (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
ds AS (
    SELECT *, CASE WHEN count(stoch_d) OVER w = 5 THEN avg(stoch_d) OVER w END AS stoch_d_slow
    FROM d WINDOW w AS (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
stoch AS (
    SELECT asset_id, asset_class, date, close, high, low, high_14, low_14, stoch_k, stoch_d, stoch_d_slow
    FROM ds WHERE stoch_d_slow IS NOT NULL
),
tg AS (
    SELECT asset_id, asset_class, date, stoch_k,
           lead(date, 15) OVER w AS target_date, lead(stoch_k, 15) OVER w AS target_k
    FROM stoch WINDOW w AS (PARTITION BY asset_id ORDER BY date)
),
targets AS (
    SELECT asset_id, asset_class, date, stoch_k, target_date, target_k, target_k - stoch_k AS delta
    FROM tg WHERE stoch_k IS NOT NULL AND target_k IS NOT NULL
),
purged_pd AS (SELECT asset_class, date, count(*) AS c FROM targets GROUP BY asset_class, date),
purged_cum AS (
    SELECT *, sum(c) OVER (PARTITION BY asset_class ORDER BY date ROWS UNBOUNDED PRECEDING) AS cum,
           sum(c) OVER (PARTITION BY asset_class) AS n
    FROM purged_pd
),
purged_cut AS (
    SELECT asset_class, min(date) AS cutoff_date FROM purged_cum
    WHERE cum >= greatest(1, floor(n::DOUBLE * 0.8::DOUBLE)) GROUP BY asset_class
),
purged AS (
    SELECT s.*, c.cutoff_date,
           CASE WHEN s.date <= c.cutoff_date AND s.target_date <= c.cutoff_date THEN 'train'
                WHEN s.date > c.cutoff_date THEN 'test' ELSE 'gap' END AS split
    FROM targets s JOIN purged_cut c ON s.asset_class = c.asset_class
)
SELECT asset_id, asset_class, date, target_date, cutoff_date, split FROM purged
