SELECT * FROM raw_rows WHERE error_message <> ''
