SELECT code, seq, 'price' AS alert_type, (trade_price - mean_price) / mean_price * 100.0 AS rate,
       trade_price, trade_volume, raw_timestamp, make_timestamp(ts_seconds * 1000000) AS "timestamp"
FROM (
    SELECT *, count(*) OVER w AS n_prev, avg(trade_price) OVER w AS mean_price
    FROM valid_ticks
    WINDOW w AS (PARTITION BY code ORDER BY seq ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
)
WHERE n_prev = 50 AND mean_price <> 0 AND abs((trade_price - mean_price) / mean_price * 100.0) >= 1.5
