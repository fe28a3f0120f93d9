SELECT * FROM user_mart WHERE day >= DATE '2025-05-31'
