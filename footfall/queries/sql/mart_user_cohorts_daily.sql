SELECT * FROM user_mart
