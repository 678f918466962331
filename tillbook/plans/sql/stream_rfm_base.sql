SELECT * FROM $rfm_base
