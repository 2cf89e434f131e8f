"""DuckDB SQL equivalents of the evaluation queries. The brute-force threshold search only suits small tables."""

VALID_CASES = (
    "(SELECT * FROM scored_cases WHERE NOT isnan(score) AND outcome IN (0, 1))"
)

CONFUSION_COUNTS = """
count(*) FILTER (flagged AND outcome = 1) AS tp, count(*) FILTER (flagged AND outcome = 0) AS fp,
count(*) FILTER (NOT flagged AND outcome = 1) AS fn, count(*) FILTER (NOT flagged AND outcome = 0) AS tn
"""

EQUIPMENT_COST = "(50000 * fn + 500 * fp + 1000 * tp)"

RISK_BANDS = """
SELECT case_id, model_name,
       CASE WHEN p < 0.3 THEN 'GREEN' WHEN p <= 0.7 THEN 'YELLOW' WHEN p > 0.7 THEN 'RED' END AS band,
       (p >= 0.5)::INT AS flagged
FROM (SELECT *, if(isnan(score), NULL, score) AS p FROM scored_cases)
"""

DECISION_COST = f"""
SELECT model_name, {CONFUSION_COUNTS},
       tp / greatest(tp + fp, 1) AS precision_rate, tp / greatest(tp + fn, 1) AS recall_rate,
       (tp + tn) / count(*) AS accuracy, {EQUIPMENT_COST} AS equipment_cost,
       10000 * fn + 500 * (fp + tp) AS clinical_cost
FROM (SELECT *, score >= 0.5 AS flagged FROM {VALID_CASES})
GROUP BY model_name
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, class::VARCHAR AS class_name, count(*) FILTER (outcome = class) AS support,
           count(*) FILTER (outcome = class AND guess = class) AS hits,
           hits / greatest(count(*) FILTER (guess = class), 1) AS p, hits / greatest(support, 1) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, (score > 0.5)::INT AS guess, unnest([0, 1]) AS class FROM {VALID_CASES})
    GROUP BY model_name, class
)
SELECT model_name, class_name, p AS precision_rate, r AS recall_rate, f AS f1, support FROM classes
UNION ALL
SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

PR_CURVE = f"""
SELECT model_name, score AS threshold, (sum(sum(outcome)) OVER falling)::BIGINT AS tp,
       (sum(sum(1 - outcome)) OVER falling)::BIGINT AS fp, tp / (tp + fp) AS precision_rate,
       tp / nullif(sum(sum(outcome)) OVER (PARTITION BY model_name), 0) AS recall_rate
FROM {VALID_CASES}
GROUP BY model_name, score
WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
"""

PR_AUC = f"""
SELECT model_name, max(tp + fp) AS n_cases, max(tp) AS n_positive, sum(strip) AS pr_area
FROM (
    SELECT *, (recall_rate - lag(recall_rate, 1, 0) OVER falling)
              * (precision_rate + lag(precision_rate, 1, 1) OVER falling) / 2 AS strip
    FROM ({PR_CURVE})
    WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
)
GROUP BY model_name
"""

ROC_AUC_TEMPLATE = f"""
SELECT {{keys}}, count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative,
       (sum(mid_rank * outcome) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_area
FROM (
    SELECT *, rank() OVER (PARTITION BY {{keys}} ORDER BY score)
              + (count(*) OVER (PARTITION BY {{keys}}, score) - 1) / 2 AS mid_rank
    FROM (SELECT *, scored_at::DATE AS ds FROM {VALID_CASES})
)
GROUP BY {{keys}}
"""

ROC_AUC = ROC_AUC_TEMPLATE.format(keys="model_name")

EXACT_DAILY_ROC_AUC = ROC_AUC_TEMPLATE.format(keys="model_name, ds")

WEIGHTED_LOG_LOSS = f"""
SELECT model_name, count(*) AS n_cases,
       -avg(5 * outcome * ln(score + 1e-8) + (1 - outcome) * ln(1 - score + 1e-8)) AS loss
FROM {VALID_CASES}
WHERE score BETWEEN 0 AND 1
GROUP BY model_name
"""

OPTIMAL_THRESHOLD = f"""
WITH tried AS (
    SELECT *, if(grid_no = 99, 0.99::DOUBLE, 0.01::DOUBLE + grid_no * (0.98::DOUBLE / 99)) AS threshold,
           score >= threshold AS flagged
    FROM (SELECT *, unnest(range(100))::INT AS grid_no FROM {VALID_CASES})
)
SELECT model_name, grid_no, threshold, 10000 * fn + 500 * (fp + tp) AS least_cost, tp, fp, fn
FROM (SELECT model_name, grid_no, threshold, {CONFUSION_COUNTS} FROM tried GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY least_cost, grid_no) = 1
"""

FLEET_COST_CURVE = f"""
WITH tried AS (
    SELECT *, 0.01::DOUBLE + grid_no * 0.01::DOUBLE AS threshold, score >= threshold AS flagged
    FROM (SELECT *, unnest(range(99))::INT AS grid_no FROM {VALID_CASES})
)
SELECT model_name, grid_no, threshold, fp * 100000 / n AS false_alarms, fn * 100000 / n AS missed,
       tp * 100000 / n AS caught, {EQUIPMENT_COST} * 100000 / n AS daily_cost,
       tp / greatest(tp + fn, 1) AS recall_rate, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT model_name, grid_no, threshold, count(*) AS n, {CONFUSION_COUNTS} FROM tried GROUP BY ALL)
"""

COST_VS_F1 = f"""
WITH curve AS ({FLEET_COST_CURVE}),
cheapest AS (SELECT DISTINCT ON (model_name) * FROM curve ORDER BY daily_cost, grid_no),
sharpest AS (SELECT DISTINCT ON (model_name) * FROM curve ORDER BY f1 DESC, grid_no)
SELECT model_name, c.threshold AS cost_threshold, c.daily_cost AS least_cost, s.threshold AS f1_threshold,
       s.f1 AS best_f1, s.daily_cost AS cost_at_f1, s.daily_cost - c.daily_cost AS extra_cost,
       abs(c.grid_no - s.grid_no) < 5 AS thresholds_agree
FROM cheapest c JOIN sharpest s USING (model_name)
"""

RULE_VS_MODEL = f"""
WITH cases AS (SELECT * FROM {VALID_CASES} WHERE NOT isnan(reading)),
thresholds AS (
    SELECT model_name, pct_no, pct_no * (len(sorted) - 1) AS place, sorted[place // 100 + 1] AS low,
           low + (coalesce(sorted[place // 100 + 2], low) - low) * (place % 100 / 100) AS threshold
    FROM (
        SELECT model_name, list_sort(list(reading)) AS sorted, unnest(range(1, 100))::INT AS pct_no
        FROM cases GROUP BY model_name
    )
),
rules AS (
    SELECT model_name, pct_no, direction, threshold, {CONFUSION_COUNTS}, {EQUIPMENT_COST} AS rule_cost
    FROM (
        SELECT *, if(direction = 'below', reading < threshold, reading > threshold) AS flagged
        FROM cases JOIN (SELECT *, unnest(['below', 'above']) AS direction FROM thresholds) USING (model_name)
    )
    GROUP BY model_name, pct_no, direction, threshold
),
models AS (
    SELECT model_name, {CONFUSION_COUNTS}, {EQUIPMENT_COST} AS model_cost
    FROM (SELECT *, score >= 0.5 AS flagged FROM cases)
    GROUP BY model_name
)
SELECT model_name, pct_no, direction, threshold, rule_cost, model_cost, rule_cost - model_cost AS saving,
       if(saving > 0, 'model', 'rule') AS winner
FROM rules JOIN models USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY rule_cost, pct_no, direction DESC) = 1
"""

OUTREACH_LIST = """
SELECT case_id, model_name, score,
       row_number() OVER (PARTITION BY model_name ORDER BY score DESC, case_id) AS contact_rank
FROM scored_cases
WHERE score >= 0.1 AND NOT isnan(score)
"""
