SELECT code, seq, n_prev, mean_volume,
       coalesce(n_prev = 50 AND trade_volume >= mean_volume * 10.0, false) AS ratio_pass
FROM (
    SELECT code, seq, trade_volume,
           CAST(count(*) OVER w AS INTEGER) AS n_prev,
           avg(trade_volume) OVER w AS mean_volume
    FROM valid_ticks
    WINDOW w AS (PARTITION BY code ORDER BY seq ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
)
