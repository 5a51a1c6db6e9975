SELECT code, seq, z, coalesce(abs(z) >= 5.0, false) AS z_pass
FROM (
    SELECT code, seq,
           CASE WHEN len(prev) < 50 OR prev IS NULL THEN NULL
                WHEN mad = 0 THEN 0.0
                ELSE 0.6745 * (trade_volume - m) / mad END AS z
    FROM (
        SELECT *, list_median(list_transform(prev, lambda x: abs(x - m))) AS mad
        FROM (
            SELECT *, list_median(prev) AS m
            FROM (
                SELECT code, seq, trade_volume, list(trade_volume) OVER w AS prev
                FROM valid_ticks
                WINDOW w AS (PARTITION BY code ORDER BY seq ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
            )
        )
    )
)
