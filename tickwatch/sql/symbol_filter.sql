SELECT "partition", seq, code, trade_price, trade_volume, raw_timestamp,
       make_timestamp(ts_seconds * 1000000) AS "timestamp"
FROM valid_ticks
WHERE code IN ('KRW-BTC', 'KRW-ETH', 'KRW-XRP', 'KRW-SOL')
