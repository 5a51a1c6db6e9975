-- Valid compact ticks of tick_topic: a JSON object with a text code, finite
-- numeric price and volume, and integer raw_timestamp and timestamp.
WITH RECURSIVE recs AS (
    SELECT "partition", "offset" AS seq, decode(value) AS s FROM tick_topic
), typed AS (
    SELECT "partition", seq, s,
           CASE WHEN json_valid(s) THEN json_type(s) END AS root,
           CASE WHEN json_valid(s) THEN json_type(s, '$.code') END AS t_code,
           CASE WHEN json_valid(s) THEN json_type(s, '$.trade_price') END AS t_price,
           CASE WHEN json_valid(s) THEN json_type(s, '$.trade_volume') END AS t_volume,
           CASE WHEN json_valid(s) THEN json_type(s, '$.raw_timestamp') END AS t_raw,
           CASE WHEN json_valid(s) THEN json_type(s, '$.timestamp') END AS t_ts
    FROM recs
), decoded AS (
    SELECT "partition", seq,
           json_extract_string(s, '$.code') AS code,
           CAST(json_extract(s, '$.trade_price') AS DOUBLE) AS trade_price,
           CAST(json_extract(s, '$.trade_volume') AS DOUBLE) AS trade_volume,
           CAST(json_extract(s, '$.raw_timestamp') AS BIGINT) AS raw_timestamp,
           CAST(json_extract(s, '$.timestamp') AS BIGINT) AS ts_seconds
    FROM typed
    WHERE root = 'OBJECT' AND t_code = 'VARCHAR'
      AND t_price IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND t_volume IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND t_raw IN ('UBIGINT', 'BIGINT') AND t_ts IN ('UBIGINT', 'BIGINT')
), valid_ticks AS (
    -- NaN and Infinity tokens parse but do not convert to finite doubles.
    SELECT * FROM decoded
    WHERE trade_price IS NOT NULL AND trade_volume IS NOT NULL
      AND isfinite(trade_price) AND isfinite(trade_volume)
)
