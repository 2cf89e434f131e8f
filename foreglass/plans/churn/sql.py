"""DuckDB SQL for the churn features."""

TIME_FORMATS = (
    "%Y-%m-%d %H:%M:%S",
    "%m/%d/%Y %H:%M",
    "%d/%m/%Y %H:%M",
    "%m-%d-%Y %H:%M",
    "%Y/%m/%d %H:%M:%S",
)

# A format matches only if the parsed timestamp round-trips to the original string.
TIMESTAMP_PARSE_EXPRS = ", ".join(
    f"CASE WHEN strftime(try_strptime(written, '{fmt}'), '{fmt}') = written "
    f"AND year(try_strptime(written, '{fmt}')) >= 1 THEN try_strptime(written, '{fmt}') END"
    for fmt in TIME_FORMATS
)

PARSED_MESSAGES = f"""
SELECT *, coalesce({TIMESTAMP_PARSE_EXPRS}) AS sent_ts,
       CASE WHEN sent_ts IS NOT NULL THEN list_position([{TIMESTAMP_PARSE_EXPRS}], sent_ts) END AS layout_no
FROM (SELECT *, trim(sent_at, ' ') AS written FROM chat_logs)
"""

NORMALISE_TIMESTAMPS = f"SELECT message_id, sent_ts, layout_no FROM ({PARSED_MESSAGES})"

ENTITY_ROLLUP = f"""
SELECT customer_id, count(sent_ts) AS n_messages, min(sent_ts) AS first_ts, max(sent_ts) AS last_ts,
       (epoch(last_ts) - epoch(first_ts)) / 86400 AS duration_days,
       count(*) FILTER (contains(lower(intent), 'cancel')) AS cancel_count, max(churn) AS churn
FROM ({PARSED_MESSAGES})
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

COHORT_MEANS = f"""
SELECT churn, count(*) AS n_customers, avg(n_messages) AS mean_messages, avg(cancel_count) AS mean_cancels
FROM ({ENTITY_ROLLUP})
WHERE churn IS NOT NULL
GROUP BY churn
"""
