-- Landed frames whose payload is a JSON object, with the JSON types of the
-- fields the detectors use; frames_to_ticks keeps those that make a tick.
WITH typed_frames AS (
    SELECT landed_file, line_no, payload AS s,
           CASE WHEN json_valid(payload) THEN json_type(payload) END AS root,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.code') END AS t_code,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.trade_price') END AS t_price,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.trade_volume') END AS t_volume,
           CASE WHEN json_valid(payload) THEN json_type(payload, '$.timestamp') END AS t_ts
    FROM ticker_frames
), coded_frames AS (
    SELECT landed_file, line_no, s, json_extract_string(s, '$.code') AS code, t_price, t_volume, t_ts
    FROM typed_frames
    WHERE root = 'OBJECT' AND t_code = 'VARCHAR'
), frame_ticks AS (
    SELECT landed_file, line_no, code,
           CAST(json_extract(s, '$.trade_price') AS DOUBLE) AS trade_price,
           CAST(json_extract(s, '$.trade_volume') AS DOUBLE) AS trade_volume,
           CAST(json_extract(s, '$.timestamp') AS BIGINT) AS raw_timestamp
    FROM coded_frames
    WHERE t_price IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND t_volume IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND t_ts IN ('UBIGINT', 'BIGINT')
), valid_frames AS (
    -- NaN and Infinity tokens parse but do not convert to finite doubles.
    SELECT * FROM frame_ticks
    WHERE trade_price IS NOT NULL AND trade_volume IS NOT NULL
      AND isfinite(trade_price) AND isfinite(trade_volume)
)
