WITH committed AS (
    SELECT kafka_partition, arg_max(committed_offset, (commit_time, committed_offset)) AS position
    FROM offset_commits
    WHERE consumer_group = 'raw_ingest' AND topic = 'shop-events-raw'
    GROUP BY kafka_partition
),
started AS (
    SELECT *,
        coalesce(position, min(kafka_offset) OVER (PARTITION BY kafka_partition)) AS start_offset,
        kafka_offset >= start_offset AS lands
    FROM message_rows LEFT JOIN committed USING (kafka_partition)
    WHERE topic = 'shop-events-raw'
)
SELECT kafka_partition, start_offset, count(*) FILTER (lands) AS landed_rows,
    count(*) FILTER (lands AND error_message = '') AS valid_rows,
    count(*) FILTER (lands AND error_message <> '') AS invalid_rows,
    coalesce(max(kafka_offset + 1) FILTER (lands), start_offset) AS next_offset
FROM started
GROUP BY kafka_partition, start_offset
