SELECT * FROM prepared WHERE day BETWEEN DATE '2025-03-03' AND DATE '2025-06-30'
