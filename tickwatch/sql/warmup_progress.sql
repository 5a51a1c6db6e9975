SELECT code, count(*) AS n_ticks,
       max(CASE WHEN rn = 51 THEN seq END) AS first_warm_seq,
       greatest(count(*) - 50, 0) AS warm_ticks
FROM (SELECT code, seq, row_number() OVER (PARTITION BY code ORDER BY seq) AS rn FROM valid_ticks)
GROUP BY code
