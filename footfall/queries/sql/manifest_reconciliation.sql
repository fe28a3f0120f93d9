SELECT object_key,
    count(source_row_number) AS raw_rows,
    count(DISTINCT source_row_number) AS distinct_rows,
    count(DISTINCT ingest_run_id) AS load_runs,
    count(bucket_name) AS manifest_rows,
    CASE
        WHEN raw_rows = 0 THEN 'no_rows'
        WHEN manifest_rows = 0 THEN 'not_recorded'
        WHEN raw_rows > distinct_rows THEN 'reloaded'
        ELSE 'ok'
    END AS status
FROM (
    SELECT source_object AS object_key, source_row_number, ingest_run_id
    FROM raw_events WHERE source = 'csv'
    UNION ALL BY NAME
    SELECT object_key, bucket_name
    FROM ingested_objects WHERE source = 'csv' AND bucket_name = 'event-drop'
)
GROUP BY object_key
