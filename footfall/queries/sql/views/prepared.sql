SELECT *
FROM valid_rows
WHERE ingest_seq IN (SELECT max(ingest_seq) FROM valid_rows GROUP BY dedup_key)
