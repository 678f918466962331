SELECT count(*) AS bad_returns FROM $gate_returns WHERE order_status <> 'completed'
