"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from foreglass.plans.churn.sql import ENTITY_ROLLUP
from foreglass.plans.moderation.sql import (
    FIRST_HATEFUL_POST,
    POSTS_WITH_TEXT,
    SEMANTIC_RANKING,
)
from foreglass.plans.pumps.sql import (
    UNPIVOT_SENSORS,
    FAILURE_EPISODES,
    LABELLED_READINGS,
    ROLLING_COLUMNS,
    ROLLING_VALUES,
    SENSORS,
    TOP_VARIANCE_JOIN,
)
from foreglass.plans.revenue.sql import DELIVERED_PAYMENTS

STREAM_DAILY_REVENUE = f"""
SELECT shop_id, ds, sum(amount)::DECIMAL(18, 2) AS revenue, count(*) AS n_payments, max(received_at) AS last_received
FROM ({DELIVERED_PAYMENTS})
WHERE ds >= DATE '2017-01-01'
GROUP BY shop_id, ds
"""

STREAM_CUSTOMER_ROLLUP = ENTITY_ROLLUP

STREAM_SENSOR_HEALTH = f"""
SELECT pump_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_rows,
       count(*) - count(DISTINCT reading_id) AS n_repeats,
       (60 - count(DISTINCT minute(ts)))::INT AS silent_minutes,
       sum(len(list_filter([{", ".join(SENSORS)}], lambda x: x IS NULL OR isnan(x))))::BIGINT AS n_missing,
       count(*) FILTER (machine_status IS DISTINCT FROM 'NORMAL') AS n_failing,
       max(epoch_us(received_at) - epoch_us(ts)) / 1000000 AS max_delay_seconds
FROM pump_readings
GROUP BY pump_id, hour_start
"""

STREAM_FAILURE_EPISODES = f"""
WITH runs AS (
    SELECT pump_id, run_no AS episode_no, arg_min(reading_id, row_no) AS first_reading_id,
           run_no = max(run_no) OVER (PARTITION BY pump_id) AS is_open
    FROM ({LABELLED_READINGS})
    GROUP BY pump_id, run_no
)
SELECT pump_id, first_reading_id, start_ts, end_ts, n_rows, has_broken, has_recovering, is_open
FROM ({FAILURE_EPISODES}) JOIN runs USING (pump_id, episode_no)
"""

ACCEPTED_READINGS = """
SELECT * FROM pump_readings
QUALIFY coalesce(ts > max(ts) OVER (
    PARTITION BY pump_id ORDER BY received_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), true)
"""

STREAM_ROLLING_FEATURES = f"""
WITH ranked_values AS (
    SELECT reading_id, pump_id, ts, ts AS row_no, rank_no,
           last_value(x IGNORE NULLS) OVER (PARTITION BY pump_id, sensor ORDER BY ts) AS x
    FROM (SELECT reading_id, pump_id, ts, {UNPIVOT_SENSORS} FROM ({ACCEPTED_READINGS}))
    {TOP_VARIANCE_JOIN}
)
SELECT reading_id, pump_id, ts, {ROLLING_COLUMNS} FROM ({ROLLING_VALUES}) GROUP BY ALL
"""

STREAM_POST_TRIAGE = f"""
WITH seeds AS (SELECT post_id AS query_id FROM ({POSTS_WITH_TEXT})),
corpus AS (SELECT query_id AS post_id FROM ({FIRST_HATEFUL_POST.format(condition="true")}))
SELECT query_id AS post_id, closest.post_id AS seed_id, similarity
FROM seeds LEFT JOIN (SELECT * FROM ({SEMANTIC_RANKING}) WHERE rank_no = 1) closest USING (query_id)
"""
