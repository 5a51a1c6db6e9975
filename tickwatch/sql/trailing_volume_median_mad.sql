SELECT code, seq, n_prev, median_volume,
       list_median(list_transform(prev, lambda x: abs(x - median_volume))) AS mad_volume
FROM (
    SELECT code, seq, CAST(coalesce(len(prev), 0) AS INTEGER) AS n_prev, prev, list_median(prev) AS median_volume
    FROM (
        SELECT code, seq, list(trade_volume) OVER w AS prev
        FROM valid_ticks
        WINDOW w AS (PARTITION BY code ORDER BY seq ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
    )
)
