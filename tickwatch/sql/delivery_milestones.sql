SELECT topic, n AS total, "partition", "offset", value
FROM (
    SELECT topic, "partition", "offset", decode(value) AS value,
           row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") AS n
    FROM (SELECT topic, "partition", "offset", "timestamp", value FROM raw_topic
          UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM tick_topic
          UNION ALL SELECT topic, "partition", "offset", "timestamp", value FROM alert_topic)
)
WHERE n % 1000 = 0
