SELECT code, seq, coalesce(prev_prices, []) AS prev_prices, coalesce(prev_volumes, []) AS prev_volumes
FROM (
    SELECT code, seq, list(trade_price) OVER w AS prev_prices, list(trade_volume) OVER w AS prev_volumes
    FROM valid_ticks
    WINDOW w AS (PARTITION BY code ORDER BY seq ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
)
