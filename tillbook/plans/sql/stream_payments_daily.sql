SELECT timezone('UTC', paid_at)::DATE AS day, method, count(*) AS attempts,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status IN ('captured', 'authorized')) AS settled,
       coalesce(sum(paid_amount) FILTER (status IN ('captured', 'authorized')), 0) AS settled_amount,
       round(100000 * failed // nullif(attempts, 0) * 0.001, 2) AS failure_rate_pct
FROM (SELECT DISTINCT * FROM shop_payments)
WHERE paid_at IS NOT NULL
GROUP BY day, method
