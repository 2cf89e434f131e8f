"""DuckDB SQL equivalents of the pump queries."""

from foreglass.sources.schemas import SENSOR_PREFIX

SENSORS = [f"{SENSOR_PREFIX}{number:02d}" for number in range(52)]

# Unpivots the sensor columns into one row per reading and sensor, with columns sensor and x.
UNPIVOT_SENSORS = f"""
unnest({SENSORS}) AS sensor, unnest(list_transform([{", ".join(SENSORS)}], lambda v: if(isnan(v), NULL, v))) AS x
"""

LABELLED_READINGS = """
WITH numbered AS (
    SELECT *, machine_status IS DISTINCT FROM 'NORMAL' AS failing,
           row_number() OVER (PARTITION BY pump_id ORDER BY ts, reading_id) - 1 AS row_no
    FROM pump_readings
),
changes AS (
    SELECT *, coalesce(failing <> lag(failing) OVER (PARTITION BY pump_id ORDER BY row_no), false) AS changed
    FROM numbered
)
SELECT *, count(*) FILTER (changed) OVER (PARTITION BY pump_id ORDER BY row_no) AS run_no,
       max(failing::INT) OVER (
           PARTITION BY pump_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 1440 MINUTES FOLLOWING
       ) AS failure_in_24h
FROM changes
"""

HORIZON_LABEL = (
    f"SELECT pump_id, row_no, ts, run_no, failure_in_24h FROM ({LABELLED_READINGS})"
)

NULL_PROFILE = f"""
WITH cells AS (
    SELECT pump_id, sensor AS column_name, x IS NULL AS missing FROM (SELECT pump_id, {UNPIVOT_SENSORS} FROM pump_readings)
    UNION ALL
    SELECT pump_id, 'machine_status', machine_status IS NULL FROM pump_readings
)
SELECT pump_id, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       100 * n_missing / n_rows AS missing_pct,
       CASE WHEN round_even(10000 * n_missing / n_rows, 0) > 9900 THEN 'drop'
            WHEN round_even(10000 * n_missing / n_rows, 0) > 2000 THEN 'high'
            WHEN round_even(10000 * n_missing / n_rows, 0) > 0 THEN 'low' ELSE 'none' END AS tier
FROM cells
GROUP BY pump_id, column_name
"""

STATUS_DISTRIBUTION = """
SELECT machine_status, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS row_share, row_share < 0.01 AS is_rare
FROM pump_readings
GROUP BY machine_status
QUALIFY machine_status IS NOT NULL
"""

SENSOR_TREATMENTS = f"""
SELECT pump_id, column_name AS sensor, tier = 'drop' AS is_dropped, if(is_dropped, 0, n_missing) AS n_filled
FROM ({NULL_PROFILE})
WHERE column_name <> 'machine_status'
"""

SENSOR_AUDIT = f"""
WITH logs AS (
    SELECT pump_id, count(*) AS n_rows, (epoch_us(max(ts)) - epoch_us(min(ts))) // 60000000 + 1 AS expected_rows,
           count(*) FILTER (machine_status = 'NORMAL') AS n_normal,
           count(*) FILTER (machine_status = 'BROKEN') AS n_broken,
           count(*) FILTER (machine_status = 'RECOVERING') AS n_recovering,
           list_min(map_values(histogram(machine_status))) AS rarest
    FROM pump_readings GROUP BY pump_id
),
uniques AS (SELECT pump_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM pump_readings) GROUP BY pump_id),
tiers AS (
    SELECT pump_id, count(*) FILTER (tier = 'drop')::INT AS n_drop, count(*) FILTER (tier = 'high')::INT AS n_high,
           count(*) FILTER (tier = 'low')::INT AS n_low
    FROM ({NULL_PROFILE}) WHERE column_name <> 'machine_status' GROUP BY pump_id
)
SELECT pump_id, n_rows, n_rows - n_distinct AS n_repeats, expected_rows, expected_rows - n_rows AS gap, n_normal,
       n_broken, n_recovering, n_rows - n_normal - n_broken - n_recovering AS n_other,
       coalesce(100 * rarest < n_rows, false) AS imbalanced, n_drop, n_high, n_low
FROM logs JOIN uniques USING (pump_id) JOIN tiers USING (pump_id)
"""

CLEANED_VALUES = f"""
SELECT pump_id, row_no, ts, machine_status, failure_in_24h, sensor,
       CASE WHEN NOT is_dropped THEN coalesce(
           last_value(x IGNORE NULLS) OVER (PARTITION BY pump_id, sensor ORDER BY row_no),
           arg_min(x, row_no) OVER (PARTITION BY pump_id, sensor)
       ) END AS x
FROM (SELECT pump_id, row_no, ts, machine_status, failure_in_24h, {UNPIVOT_SENSORS} FROM ({LABELLED_READINGS}))
JOIN ({SENSOR_TREATMENTS}) USING (pump_id, sensor)
"""

CLEAN_SENSORS = f"""
SELECT pump_id, row_no, ts, {", ".join(f"max(x) FILTER (sensor = '{name}') AS {name}" for name in SENSORS)},
       machine_status
FROM ({CLEANED_VALUES})
GROUP BY pump_id, row_no, ts, machine_status
"""

TOP_VARIANCE_COLUMNS = f"""
SELECT (row_number() OVER (ORDER BY var_samp(x) DESC, sensor))::INT AS rank_no, sensor, var_samp(x) AS sample_variance,
       count(x) AS n_values
FROM ({CLEANED_VALUES})
GROUP BY sensor
HAVING n_values >= 2
QUALIFY rank_no <= 15
"""

# Always retain the first sensor so that readings are not filtered out when no sensor is ranked.
TOP_VARIANCE_JOIN = f"LEFT JOIN ({TOP_VARIANCE_COLUMNS}) USING (sensor) WHERE rank_no IS NOT NULL OR sensor = '{SENSORS[0]}'"

# Rolling features over ranked_values (pump_id, rank_no, row_no, x), and the expressions that pivot them to wide format.
ROLLING_VALUES = """
SELECT *, avg(x) OVER recent AS rmean,
       CASE WHEN min(x) OVER recent = max(x) OVER recent THEN 0 ELSE stddev_samp(x) OVER recent END AS rstd,
       x - coalesce(lag(x) OVER in_time, x) AS diff
FROM ranked_values
WINDOW in_time AS (PARTITION BY pump_id, rank_no ORDER BY row_no),
       recent AS (PARTITION BY pump_id, rank_no ORDER BY row_no ROWS 59 PRECEDING)
"""
ROLLING_COLUMNS = ", ".join(
    f"max({feature}) FILTER (rank_no = {rank}) AS {feature}_{rank:02d}"
    for feature in ("rmean", "rstd", "diff")
    for rank in range(1, 16)
)

SENSOR_FEATURES = f"""
WITH ranked_values AS (SELECT * FROM ({CLEANED_VALUES}) {TOP_VARIANCE_JOIN})
SELECT pump_id, row_no, ts, failure_in_24h, (machine_status = 'NORMAL')::INT AS is_normal, {ROLLING_COLUMNS}
FROM ({ROLLING_VALUES})
WHERE machine_status IS NOT NULL
GROUP BY ALL
"""

FAILURE_EPISODES = f"""
SELECT pump_id, run_no AS episode_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
       count(*) FILTER (machine_status = 'BROKEN') > 0 AS has_broken,
       count(*) FILTER (machine_status = 'RECOVERING') > 0 AS has_recovering
FROM ({LABELLED_READINGS})
WHERE failing
GROUP BY pump_id, run_no
"""

SPLIT_BY_TIME_FRACTION = f"""
WITH placed AS (
    SELECT pump_id, ts, failure_in_24h AS y, row_number() OVER (PARTITION BY pump_id ORDER BY row_no) AS place,
           count(*) OVER (PARTITION BY pump_id) AS n
    FROM ({LABELLED_READINGS}) WHERE machine_status IS NOT NULL
),
sides AS (
    SELECT *, if(bool_or(y = 1 AND place > 6 * n // 10) OVER (PARTITION BY pump_id), 6, 5) AS tenths,
           place <= tenths * n // 10 AS trains
    FROM placed
)
SELECT pump_id, tenths / 10 AS train_fraction,
       count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       max(ts) FILTER (trains) AS last_train_ts, min(ts) FILTER (NOT trains) AS first_test_ts,
       avg(y) FILTER (trains) AS train_positive_rate, avg(y) FILTER (NOT trains) AS test_positive_rate
FROM sides
GROUP BY pump_id, tenths
"""

PERCENTILE_GRID = f"""
WITH sorted AS (
    SELECT sensor, x, row_number() OVER rising - 1 AS place, lead(x, 1, x) OVER rising AS above
    FROM (SELECT {UNPIVOT_SENSORS} FROM pump_readings) WHERE x IS NOT NULL
    WINDOW rising AS (PARTITION BY sensor ORDER BY x)
),
wanted AS (SELECT sensor, count(*) AS n_values, unnest(range(1, 100))::INT AS pct_no FROM sorted GROUP BY sensor)
SELECT w.sensor, pct_no, x + (above - x) * (pct_no * (n_values - 1) % 100 / 100) AS pct_value, n_values
FROM wanted w JOIN sorted s ON w.sensor = s.sensor AND place = pct_no * (n_values - 1) // 100
"""

SENSOR_OUTLIERS = f"""
WITH present AS (SELECT * FROM (SELECT pump_id, {UNPIVOT_SENSORS} FROM pump_readings) WHERE x IS NOT NULL),
quartiles AS (
    SELECT pump_id, sensor, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM present GROUP BY ALL
)
SELECT pump_id, sensor, count(*) AS n_values, q1, q3, count(*) FILTER (x < q1 - 1.5 * (q3 - q1) - 1e-9) AS n_low,
       count(*) FILTER (x > q3 + 1.5 * (q3 - q1) + 1e-9) AS n_high, 100 * (n_low + n_high) / n_values AS outlier_pct
FROM present JOIN quartiles USING (pump_id, sensor)
GROUP BY pump_id, sensor, q1, q3
"""

RULE_SEARCH = f"""
WITH tallies AS (
    SELECT sensor, x, sum(failure_in_24h) AS positives, sum(1 - failure_in_24h) AS negatives
    FROM (SELECT failure_in_24h, {UNPIVOT_SENSORS} FROM ({LABELLED_READINGS})) WHERE x IS NOT NULL
    GROUP BY sensor, x
),
rules AS (
    SELECT sensor, pct_no, unnest(['below', 'above']) AS direction, pct_value AS threshold FROM ({PERCENTILE_GRID})
),
counted AS (
    SELECT sensor, pct_no, direction, threshold,
           sum(if(fires, positives, 0))::BIGINT AS tp, sum(if(fires, negatives, 0))::BIGINT AS fp,
           sum(if(fires, 0, positives))::BIGINT AS fn, sum(if(fires, 0, negatives))::BIGINT AS tn
    FROM (
        SELECT *, if(direction = 'below', x < threshold, x > threshold) AS fires FROM rules JOIN tallies USING (sensor)
    )
    GROUP BY ALL
)
SELECT *, 50000 * fn + 500 * fp + 1000 * tp AS total_cost, tp / greatest(tp + fn, 1) AS recall_rate,
       tp / greatest(tp + fp, 1) AS precision_rate,
       row_number() OVER (PARTITION BY sensor ORDER BY total_cost, pct_no, direction DESC) = 1 AS is_best
FROM counted
"""

WARNING_LEAD_TIME = f"""
WITH alarm AS (
    SELECT * FROM ({RULE_SEARCH})
    ORDER BY 2 * tp / greatest(2 * tp + fp + fn, 1) DESC, sensor, pct_no, direction DESC LIMIT 1
),
normal AS (
    SELECT pump_id, ts, if(direction = 'below', x < threshold, x > threshold) AS fires
    FROM (SELECT pump_id, ts, {UNPIVOT_SENSORS} FROM pump_readings WHERE machine_status = 'NORMAL')
    JOIN alarm USING (sensor)
)
SELECT e.pump_id, episode_no, start_ts, (SELECT sensor FROM alarm) AS sensor, (SELECT pct_no FROM alarm) AS pct_no,
       (SELECT direction FROM alarm) AS direction, count(ts) AS n_before, count(*) FILTER (fires) AS n_alarms,
       (epoch_us(start_ts) - epoch_us(min(ts) FILTER (fires))) / 60000000 AS lead_minutes
FROM ({FAILURE_EPISODES}) e
LEFT JOIN normal n ON e.pump_id = n.pump_id AND ts >= start_ts - INTERVAL 1440 MINUTES AND ts < start_ts
WHERE EXISTS (FROM alarm)
GROUP BY e.pump_id, episode_no, start_ts
"""

# The next two queries require an ``episodes`` table with columns pump_id, start_ts and end_ts.
LABELS_FROM_EPISODES = """
SELECT pump_id, row_number() OVER (PARTITION BY pump_id ORDER BY ts, reading_id) - 1 AS row_no, ts,
       EXISTS (FROM episodes e WHERE e.pump_id = r.pump_id AND ts BETWEEN start_ts AND end_ts)::INT AS in_episode,
       EXISTS (
           FROM episodes e
           WHERE e.pump_id = r.pump_id
             AND (ts BETWEEN start_ts AND end_ts OR start_ts > ts AND start_ts <= ts + INTERVAL 1440 MINUTES)
       )::INT AS failure_in_24h
FROM pump_readings r
"""
EPISODE_DOWNTIME = """
SELECT pump_id, count(*) AS n_outages, sum(length) / 60000000 AS down_minutes
FROM (
    SELECT pump_id, epoch_us(max(end_ts)) - epoch_us(min(start_ts)) AS length
    FROM (
        SELECT *, count(*) FILTER (start_ts > covered) OVER (PARTITION BY pump_id ORDER BY start_ts) AS outage_no
        FROM (
            SELECT *, max(end_ts) OVER (
                PARTITION BY pump_id ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS covered
            FROM episodes WHERE pump_id IS NOT NULL AND start_ts <= end_ts
        )
    )
    GROUP BY pump_id, outage_no
)
GROUP BY pump_id
"""

PUMP_DOWNTIME = f"WITH episodes AS ({FAILURE_EPISODES}) {EPISODE_DOWNTIME}"
