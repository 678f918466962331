SELECT * FROM $orphan_orders, $orphan_items, $bad_returns, $refund_overpaid
