"""DuckDB SQL equivalents of the revenue queries."""

DELIVERED_PAYMENTS = """
SELECT shop_id, order_purchase_timestamp::DATE AS ds, received_at,
       coalesce(try_cast(payment_value::VARCHAR AS DECIMAL(18, 2)), 0) AS amount
FROM shop_orders JOIN order_payments USING (order_id)
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
"""

DAILY_REVENUE_UPSERT = f"""
WITH paid AS ({DELIVERED_PAYMENTS}),
calendar AS (
    SELECT shop_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM paid GROUP BY shop_id
)
SELECT shop_id, ds, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue, count(amount) AS n_payments,
       date_trunc('quarter', max(received_at))::DATE AS last_load
FROM calendar LEFT JOIN paid USING (shop_id, ds)
WHERE ds >= DATE '2017-01-01'
GROUP BY shop_id, ds
"""

DAILY_REVENUE = f"SELECT shop_id, ds, revenue, n_payments FROM ({DAILY_REVENUE_UPSERT})"

TOTAL_DAILY_REVENUE = f"""
WITH paid AS ({DELIVERED_PAYMENTS}),
calendar AS (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM paid)
SELECT ds, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue, count(amount) AS n_payments
FROM calendar LEFT JOIN paid USING (ds)
WHERE ds >= DATE '2017-01-01'
GROUP BY ds
"""

REVENUE_LOAD_COUNTS = """
SELECT (SELECT count(*) FROM shop_orders) AS n_orders,
       (SELECT count(*) FROM order_payments) AS n_payments,
       count(*) AS n_joined,
       count(*) FILTER (order_status = 'delivered') AS n_delivered,
       (SELECT count(*) FROM shop_orders WHERE order_purchase_timestamp IS NULL) AS n_undated_orders
FROM shop_orders JOIN order_payments USING (order_id)
"""

DAILY_CENTS = f"SELECT shop_id, ds, (revenue * 100)::DOUBLE AS y FROM ({DAILY_REVENUE})"

DESCRIBE_SERIES = f"""
SELECT shop_id, count(*) AS n_days, count(*) FILTER (y = 0) AS zero_days, avg(y) / 100 AS mean_revenue,
       stddev_samp(y) / 100 AS std_revenue, min(y) / 100 AS min_revenue, quantile_cont(y, 0.25) / 100 AS q1,
       quantile_cont(y, 0.5) / 100 AS q2, quantile_cont(y, 0.75) / 100 AS q3, max(y) / 100 AS max_revenue,
       CASE WHEN count(*) < 3 THEN NULL WHEN min(y) = max(y) THEN 0 ELSE skewness(y) END AS skew,
       CASE WHEN count(*) < 4 THEN NULL WHEN min(y) = max(y) THEN 0 ELSE kurtosis(y) END AS excess_kurtosis
FROM ({DAILY_CENTS})
GROUP BY shop_id
"""

IQR_OUTLIERS = f"""
WITH days AS ({DAILY_CENTS}),
fences AS (
    SELECT shop_id, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM days GROUP BY shop_id
)
SELECT shop_id, count(*) AS n_days, low / 100 AS low_fence, high / 100 AS high_fence,
       count(*) FILTER (y < low OR y > high) AS n_outliers, 100 * n_outliers / n_days AS outlier_pct
FROM days JOIN fences USING (shop_id)
GROUP BY shop_id, low, high
"""

WEEKDAY_PROFILE = f"""
SELECT shop_id, (isodow(ds) - 1)::INT AS weekday_no, count(*) AS n_days, avg(y) / 100 AS mean_revenue
FROM ({DAILY_CENTS})
GROUP BY ALL
"""

SEASONAL_DECOMPOSE = f"""
WITH trended AS (
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN avg(y) OVER week END AS level
    FROM ({DAILY_CENTS})
    WINDOW week AS (PARTITION BY shop_id ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY shop_id) >= 14
),
effects AS (
    SELECT shop_id, isodow(ds) AS weekday, avg(y - level) - avg(avg(y - level)) OVER (PARTITION BY shop_id) AS effect
    FROM trended GROUP BY shop_id, weekday
)
SELECT t.shop_id, ds, y / 100 AS revenue, level / 100 AS trend,
       if(abs(effect) <= 1e-4, 0, effect / 100) AS seasonal,
       if(abs(y - level - effect) <= 1e-4, 0, (y - level - effect) / 100) AS residual
FROM trended t JOIN effects e ON t.shop_id = e.shop_id AND isodow(ds) = weekday
"""

ACF = f"""
WITH days AS ({DAILY_CENTS}),
kinds AS (
    SELECT shop_id, 'raw' AS series_kind, ds, y FROM days
    UNION ALL
    SELECT shop_id, 'diff', ds, y - lag(y) OVER (PARTITION BY shop_id ORDER BY ds) FROM days
),
centred AS (
    SELECT *, y - avg(y) OVER whole AS z, count(*) OVER whole AS n, var_pop(y) OVER whole AS spread
    FROM kinds WHERE y IS NOT NULL
    WINDOW whole AS (PARTITION BY shop_id, series_kind)
    QUALIFY min(y) OVER whole < max(y) OVER whole
),
correlations AS (
    SELECT a.shop_id, a.series_kind, a.n, (a.ds - b.ds)::INT AS lag_days, sum(a.z * b.z) / (a.n * a.spread) AS r
    FROM centred a JOIN centred b
      ON a.shop_id = b.shop_id AND a.series_kind = b.series_kind AND a.ds - b.ds BETWEEN 1 AND 40
    GROUP BY a.shop_id, a.series_kind, a.n, a.spread, lag_days
)
SELECT shop_id, series_kind, lag_days, if(abs(r) <= 1e-9, 0, r) AS correlation,
       1.96 * sqrt((1 + 2 * (sum(r * r) OVER rising - r * r)) / n) AS band
FROM correlations
WINDOW rising AS (PARTITION BY shop_id, series_kind ORDER BY lag_days)
"""

HOLDOUT_BY_DAYS = f"""
SELECT shop_id, ds, revenue, if(ds > max(ds) OVER shop - 30, 'test', 'train') AS split_name
FROM ({DAILY_REVENUE})
WINDOW shop AS (PARTITION BY shop_id)
"""

FORECAST_METRICS = f"""
WITH days AS (
    SELECT *, ds - (max(ds) OVER shop - 30) AS step
    FROM ({DAILY_CENTS})
    WINDOW shop AS (PARTITION BY shop_id)
    QUALIFY count(*) OVER shop >= 58
),
pairs AS (
    SELECT a.shop_id, 'last_value' AS baseline, a.y, b.y AS f
    FROM days a JOIN days b ON a.shop_id = b.shop_id AND a.step > 0 AND b.step = 0
    UNION ALL
    SELECT a.shop_id, 'last_week', a.y, b.y
    FROM days a JOIN days b ON a.shop_id = b.shop_id AND a.step > 0 AND b.step = (a.step - 1) % 7 - 6
    UNION ALL
    SELECT shop_id, 'train_mean', y, mean
    FROM days JOIN (SELECT shop_id, avg(y) AS mean FROM days WHERE step <= 0 GROUP BY shop_id) USING (shop_id)
    WHERE step > 0
)
SELECT shop_id, baseline, avg(abs(y - f)) / 100 AS mae, sqrt(avg((y - f) * (y - f))) / 100 AS rmse,
       coalesce(200 * avg(abs(y - f) / nullif(abs(y) + abs(f), 0)), 'inf'::DOUBLE) AS smape,
       100 * avg(abs((y - f) / nullif(y, 0))) AS mape, count(*) FILTER (y = 0) AS zero_actuals
FROM pairs
GROUP BY shop_id, baseline
"""

SELECT_FORECASTER = f"""
WITH errors AS (
    SELECT shop_id,
           first(baseline ORDER BY round(mae, 6), baseline) AS best_mae,
           first(baseline ORDER BY round(rmse, 6), baseline) AS best_rmse,
           first(baseline ORDER BY round(smape, 6), baseline) AS best_smape,
           max(smape) FILTER (baseline = 'last_value') AS incumbent,
           max(smape) FILTER (baseline = 'last_week') AS weekly,
           max(smape) FILTER (baseline = 'train_mean') AS mean
    FROM ({FORECAST_METRICS})
    GROUP BY shop_id
),
gains AS (
    SELECT *,
           CASE WHEN isfinite(incumbent + weekly) THEN 100 * (incumbent - weekly) / nullif(incumbent, 0) END AS by_week,
           CASE WHEN isfinite(incumbent + mean) THEN 100 * (incumbent - mean) / nullif(incumbent, 0) END AS by_mean
    FROM errors
)
SELECT shop_id, best_mae, best_rmse, best_smape,
       if(abs(by_week) <= 1e-6, 0, by_week) AS week_gain, if(abs(by_mean) <= 1e-6, 0, by_mean) AS mean_gain,
       CASE WHEN (by_week > 5 OR by_mean > 5) IS NOT TRUE THEN 'last_value'
            WHEN round(weekly, 6) < round(mean, 6) THEN 'last_week' ELSE 'train_mean' END AS recommended
FROM gains
"""
