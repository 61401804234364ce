-- The customer master in force on each run date d.
SELECT d, c.* FROM run_dates
JOIN corrected_customers c ON c.table_date = (SELECT max(table_date) FROM customer_master WHERE table_date <= d)
