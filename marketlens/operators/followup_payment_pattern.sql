-- Follow-up payments: total, by installments, by type.
SELECT 'total' AS dimension, 'all' AS value, count(*) AS payments FROM raw_payments WHERE payment_sequential >= 2
UNION ALL
SELECT 'payment_installments', CAST(payment_installments AS VARCHAR), count(*) FROM raw_payments
WHERE payment_sequential >= 2 AND payment_installments IS NOT NULL GROUP BY payment_installments
UNION ALL
SELECT 'payment_type', payment_type, count(*) FROM raw_payments
WHERE payment_sequential >= 2 AND payment_type IS NOT NULL GROUP BY payment_type
