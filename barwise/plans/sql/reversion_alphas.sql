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
),
xr AS (
    SELECT *,
           CASE WHEN stoch_k < 20 THEN 'low' WHEN stoch_k > 80 THEN 'high' ELSE 'mid' END AS regime
    FROM purged
),
fit AS (
    SELECT asset_class,
           count(*) FILTER (WHERE split = 'train') AS n_train_rows,
           coalesce(bool_or(split = 'train' AND (NOT isfinite(stoch_k) OR NOT isfinite(delta))), false) AS bad,
           sum(CASE WHEN regime = 'low' THEN 50.0 - stoch_k ELSE 0 END * delta) FILTER (WHERE split = 'train') AS xy_low,
           sum(CASE WHEN regime = 'mid' THEN 50.0 - stoch_k ELSE 0 END * delta) FILTER (WHERE split = 'train') AS xy_mid,
           sum(CASE WHEN regime = 'high' THEN 50.0 - stoch_k ELSE 0 END * delta) FILTER (WHERE split = 'train') AS xy_high,
           sum(power(CASE WHEN regime = 'low' THEN 50.0 - stoch_k ELSE 0 END, 2)) FILTER (WHERE split = 'train') AS xx_low,
           sum(power(CASE WHEN regime = 'mid' THEN 50.0 - stoch_k ELSE 0 END, 2)) FILTER (WHERE split = 'train') AS xx_mid,
           sum(power(CASE WHEN regime = 'high' THEN 50.0 - stoch_k ELSE 0 END, 2)) FILTER (WHERE split = 'train') AS xx_high
    FROM xr GROUP BY asset_class
),
alphas AS (
    SELECT asset_class,
           CASE WHEN n_train_rows < 10 THEN 'too_few_train_rows' WHEN bad THEN 'non_finite_values_in_train' END AS reason,
           n_train_rows, xy_low, xy_mid, xy_high, xx_low, xx_mid, xx_high
    FROM fit
),
models AS (
    SELECT asset_class, CASE WHEN reason IS NULL THEN 'ok' ELSE 'skipped' END AS status, reason, n_train_rows,
           CASE WHEN reason IS NULL THEN CASE WHEN xx_low = 0 THEN 0.0 ELSE xy_low / xx_low END END AS alpha_low,
           CASE WHEN reason IS NULL THEN CASE WHEN xx_mid = 0 THEN 0.0 ELSE xy_mid / xx_mid END END AS alpha_mid,
           CASE WHEN reason IS NULL THEN CASE WHEN xx_high = 0 THEN 0.0 ELSE xy_high / xx_high END END AS alpha_high
    FROM alphas
),
raw_pred AS (
    SELECT x.asset_id, x.asset_class, x.date, x.stoch_k AS current, x.target_k AS actual,
           x.stoch_k + CASE x.regime WHEN 'low' THEN m.alpha_low WHEN 'high' THEN m.alpha_high ELSE m.alpha_mid END
                       * (50.0 - x.stoch_k) AS p
    FROM xr x JOIN models m ON x.asset_class = m.asset_class
    WHERE x.split = 'test' AND m.status = 'ok'
),
preds AS (
    SELECT asset_id, asset_class, date, current, actual,
           CASE WHEN p < 0 THEN 0.0 WHEN p > 100 THEN 100.0 ELSE p END AS prediction
    FROM raw_pred
),
metrics AS (
    SELECT asset_id,
           count(*) FILTER (WHERE ok) AS n_pred_ok,
           covar_pop(prediction, actual) FILTER (WHERE ok) AS cov,
           stddev_pop(prediction) FILTER (WHERE ok) AS sp,
           stddev_pop(actual) FILTER (WHERE ok) AS sa,
           avg(CASE WHEN sign(prediction - current) = sign(actual - current) THEN 1.0 ELSE 0.0 END) FILTER (WHERE ok) AS hits
    FROM (SELECT *, isfinite(current) AND isfinite(actual) AND isfinite(prediction) AS ok FROM preds) t
    GROUP BY asset_id
),
counts AS (
    SELECT asset_id, asset_class, max(cutoff_date) AS cutoff_date, count(*) AS n_rows_total,
           count(*) FILTER (WHERE split = 'train') AS n_train_rows,
           count(*) FILTER (WHERE split = 'gap') AS n_gap_rows,
           count(*) FILTER (WHERE split = 'test') AS n_test_rows
    FROM purged GROUP BY asset_id, asset_class
),
res AS (
    SELECT c.*, m.reason AS class_reason, m.alpha_low, m.alpha_mid, m.alpha_high,
           coalesce(mt.n_pred_ok, 0) AS n_ok, mt.cov, mt.sp, mt.sa, mt.hits
    FROM counts c LEFT JOIN models m ON c.asset_class = m.asset_class LEFT JOIN metrics mt ON c.asset_id = mt.asset_id
),
results AS (
    SELECT asset_id, asset_class,
           CASE WHEN class_reason IS NULL AND n_test_rows >= 3 AND n_ok >= 3 THEN 'ok' ELSE 'skipped' END AS status,
           CASE WHEN class_reason IS NOT NULL THEN class_reason
                WHEN n_test_rows < 3 THEN 'too_few_test_rows'
                WHEN n_ok < 3 THEN 'too_few_finite_predictions' END AS reason,
           n_rows_total, cutoff_date, n_train_rows, n_gap_rows, n_test_rows, alpha_low, alpha_mid, alpha_high,
           n_test_rows AS n_eval, n_ok AS n_pred_ok,
           CASE WHEN n_test_rows > 0 THEN n_ok / n_test_rows END AS pred_ok_rate,
           CASE WHEN class_reason IS NULL AND n_test_rows >= 3 AND n_ok >= 3 AND sp >= 1e-12 AND sa >= 1e-12
                THEN cov / (sp * sa) END AS corr_pred_vs_actual,
           CASE WHEN class_reason IS NULL AND n_test_rows >= 3 AND n_ok >= 3 THEN hits END AS trend_accuracy
    FROM res
)
SELECT asset_class, status, reason, n_train_rows, alpha_low, alpha_mid, alpha_high FROM models
