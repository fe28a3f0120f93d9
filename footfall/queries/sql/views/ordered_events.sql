SELECT *, row_number() OVER (ORDER BY event_time, ingest_seq) AS place FROM prepared
