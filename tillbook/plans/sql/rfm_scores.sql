SELECT *,
       ntile(5) OVER (ORDER BY recency_days, customer_id)::INT AS r_score,
       ntile(5) OVER (ORDER BY -frequency, customer_id)::INT AS f_score,
       ntile(5) OVER (ORDER BY -monetary, customer_id)::INT AS m_score
FROM (
    SELECT customer_id, last_order_date,
           (DATE '2026-01-01' - timezone('UTC', last_order_date)::DATE)::INT AS recency_days, frequency, monetary
    FROM $rfm_base
)
