SELECT listed.object_key,
    CASE
        WHEN NOT (starts_with(listed.object_key, 'events_contract_v1_')
            AND ends_with(listed.object_key, '.csv')) THEN 'ignored'
        WHEN count(entry.object_key) > 0 THEN 'loaded'
        ELSE 'new'
    END AS status,
    count(entry.object_key) AS manifest_rows,
    make_timestamp(max(epoch_us(entry.ingested_at))) AS last_ingested_at,
    manifest_rows > 0 AND NOT bool_or(coalesce(entry.etag, '') = coalesce(listed.etag, ''))
        AS etag_changed
FROM csv_objects AS listed
LEFT JOIN ingested_objects AS entry
    ON entry.source = 'csv' AND entry.bucket_name = listed.bucket_name
    AND entry.object_key = listed.object_key
GROUP BY listed.object_key
