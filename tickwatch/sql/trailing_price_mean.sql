SELECT code, seq, n_prev, mean_price,
       CASE WHEN mean_price IS NULL OR mean_price = 0 THEN NULL
            ELSE (trade_price - mean_price) / mean_price * 100.0 END AS pct,
       n_prev = 50 AS warm
FROM (
    SELECT code, seq, trade_price,
           CAST(count(*) OVER w AS INTEGER) AS n_prev,
           avg(trade_price) OVER w AS mean_price
    FROM valid_ticks
    WINDOW w AS (PARTITION BY code ORDER BY seq ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
)
