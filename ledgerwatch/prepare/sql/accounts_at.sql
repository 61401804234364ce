-- The account master in force on each run date d.
SELECT d, a.* FROM run_dates
JOIN corrected_accounts a ON a.table_date = (SELECT max(table_date) FROM account_master WHERE table_date <= d)
