-- The self-cleaning baseline as a recursive CTE: each step advances every
-- market by one tick, carrying the baseline B after that tick; a tick that
-- raises a volume alert is not appended to it.
, numbered AS (
    SELECT code, seq, trade_price, trade_volume, raw_timestamp, ts_seconds,
           row_number() OVER (PARTITION BY code ORDER BY seq) AS rn,
           avg(trade_volume) OVER (PARTITION BY code ORDER BY seq
                                   ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS mean_h
    FROM valid_ticks
), scan(code, rn, base, z, alert) AS (
    SELECT code, CAST(0 AS BIGINT), CAST([] AS DOUBLE[]), CAST(NULL AS DOUBLE), false
    FROM (SELECT DISTINCT code FROM numbered)
    UNION ALL
    SELECT code, rn,
           CASE WHEN alert THEN base
                WHEN len(base) >= 50 THEN list_append(base[2:], trade_volume)
                ELSE list_append(base, trade_volume) END,
           z, alert
    FROM (
        SELECT code, rn, base, trade_volume, z,
               coalesce(len(base) = 50 AND abs(z) >= 5.0 AND trade_volume >= mean_h * 10.0, false) AS alert
        FROM (
            SELECT code, rn, base, trade_volume, mean_h,
                   CASE WHEN len(base) = 0 THEN NULL
                        WHEN mad = 0 THEN 0.0
                        ELSE 0.6745 * (trade_volume - m) / mad END AS z
            FROM (
                SELECT code, rn, base, trade_volume, mean_h, m,
                       list_median(list_transform(base, lambda x: abs(x - m))) AS mad
                FROM (
                    SELECT n.code, n.rn, s.base, n.trade_volume, n.mean_h, list_median(s.base) AS m
                    FROM scan s JOIN numbered n ON n.code = s.code AND n.rn = s.rn + 1
                )
            )
        )
    )
)
SELECT n.code, n.seq, 'volume' AS alert_type, s.z AS rate, n.trade_price, n.trade_volume,
       n.raw_timestamp, make_timestamp(n.ts_seconds * 1000000) AS "timestamp"
FROM scan s JOIN numbered n ON n.code = s.code AND n.rn = s.rn
WHERE s.alert
