-- The payments that screening keeps.
FROM (
    SELECT DISTINCT * FROM shop_payments WHERE COLUMNS(* EXCLUDE provider_txn_id) IS NOT NULL AND paid_amount >= 0
        AND method IN ('cod', 'card', 'wallet') AND status IN ('authorized', 'captured', 'failed', 'refunded')
)
SEMI JOIN $_kept_orders USING (order_id)
