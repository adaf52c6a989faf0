SELECT *, count(*) AS copies FROM sale_transactions GROUP BY ALL
