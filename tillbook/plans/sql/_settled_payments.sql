-- Captured or authorized payments, each once.
SELECT DISTINCT * FROM shop_payments WHERE status IN ('captured', 'authorized')
