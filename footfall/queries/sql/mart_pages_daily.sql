SELECT * FROM page_mart
