SELECT table_name, date_trunc('month', table_date)::DATE AS load_month, count(*) AS rows_before,
    count(*) FILTER (table_date >= DATE '2026-01-01') AS rows_after
FROM (
    SELECT 'ledger' AS table_name, table_date FROM ledger
    UNION ALL SELECT 'early_ledger', table_date FROM early_ledger
    UNION ALL SELECT 'customer_master', table_date FROM customer_master
    UNION ALL SELECT 'account_master', table_date FROM account_master
)
GROUP BY ALL
