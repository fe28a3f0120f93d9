SELECT row_number() OVER (ORDER BY day DESC) AS position, * FROM kpi_mart QUALIFY position <= 5
