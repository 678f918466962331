SELECT * EXCLUDE (margin_change, alert) FROM $category_margin_monthly WHERE alert
