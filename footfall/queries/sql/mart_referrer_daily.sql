SELECT * FROM referrer_mart
