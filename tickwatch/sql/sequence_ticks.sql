SELECT code, seq,
       row_number() OVER (PARTITION BY code ORDER BY seq) AS tick_no,
       count(*) OVER (PARTITION BY code) AS n_ticks
FROM valid_ticks
