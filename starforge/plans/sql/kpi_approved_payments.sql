WITH p AS (SELECT DISTINCT payment_id, amount FROM payment WHERE upper(trim(status)) IN ('APPROVED', 'APROBADO'))
SELECT count(*) AS approved_payments, CAST(sum(amount) AS DECIMAL(38,2)) AS approved_amount FROM p
