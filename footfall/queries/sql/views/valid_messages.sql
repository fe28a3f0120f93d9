SELECT * FROM distinct_messages WHERE error_message = ''
