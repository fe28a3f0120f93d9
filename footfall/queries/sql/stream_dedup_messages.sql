SELECT DISTINCT topic, kafka_partition, kafka_offset,
    make_timestamp(epoch_us(broker_time)) AS broker_time, raw_payload
FROM kafka_messages
