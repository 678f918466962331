SELECT * FROM $cap_refunds
