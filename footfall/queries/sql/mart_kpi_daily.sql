SELECT * FROM kpi_mart
