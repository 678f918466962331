SELECT DISTINCT cohort_month, cohort_customers FROM $customer_cohorts
