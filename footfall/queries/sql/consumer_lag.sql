SELECT consumer_group, topic, kafka_partition, end_offset, committed_offset,
    end_offset - committed_offset AS partition_lag,
    CAST(sum(end_offset - committed_offset) OVER (PARTITION BY consumer_group, topic) AS BIGINT)
        AS total_lag
FROM (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, topic, kafka_partition
        ORDER BY commit_time DESC, committed_offset DESC
    ) = 1
)
JOIN (
    SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset
    FROM kafka_messages GROUP BY ALL
) USING (topic, kafka_partition)
