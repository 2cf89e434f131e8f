"""DuckDB SQL for the sliding price windows."""

SEQUENCE_DATASET = """
WITH scaled AS (
    SELECT ticker, trade_date, min(close_price) OVER whole AS min_price, max(close_price) OVER whole AS max_price,
           (close_price - min_price) / if(max_price = min_price, 1, max_price - min_price) AS target,
           count(*) OVER whole - 21 AS n_targets
    FROM (SELECT DISTINCT * FROM stock_prices WHERE NOT isnan(close_price))
    WINDOW whole AS (PARTITION BY ticker)
)
SELECT ticker, trade_date, list(target) OVER (in_time ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) AS history, target,
       if(row_number() OVER in_time - 21 <= 4 * n_targets // 5, 'train', 'test') AS split_name, min_price, max_price
FROM scaled
WINDOW in_time AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY row_number() OVER in_time > 21
"""
