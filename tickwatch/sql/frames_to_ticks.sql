SELECT landed_file, line_no, code, trade_price, trade_volume, raw_timestamp,
       make_timestamp(CAST(floor(raw_timestamp / 1000.0) AS BIGINT) * 1000000) AS "timestamp"
FROM valid_frames
