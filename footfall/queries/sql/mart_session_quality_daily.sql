SELECT * FROM session_mart
