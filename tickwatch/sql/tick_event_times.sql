SELECT "partition", seq, epoch_s, make_timestamp(epoch_s * 1000000) AS event_time,
       strftime(make_timestamp(epoch_s * 1000000), '%Y-%m-%d %H:%M:%S') AS local_text
FROM (SELECT "partition", seq, CAST(floor(raw_timestamp / 1000.0) AS BIGINT) AS epoch_s FROM valid_ticks)
