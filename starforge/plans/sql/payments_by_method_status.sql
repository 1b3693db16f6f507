SELECT method, status, count(*) AS n_payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount FROM payment GROUP BY 1, 2
