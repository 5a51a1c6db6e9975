SELECT topic, count(*) AS delivered
FROM (SELECT topic FROM raw_topic UNION ALL SELECT topic FROM tick_topic UNION ALL SELECT topic FROM alert_topic)
GROUP BY topic
