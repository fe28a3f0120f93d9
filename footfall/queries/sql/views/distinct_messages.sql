SELECT DISTINCT * FROM message_rows
