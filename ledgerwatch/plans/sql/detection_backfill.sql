WITH stored AS (
    SELECT 'net_ledger' AS list_name, table_date, act_no FROM net_ledger
    UNION ALL SELECT 'early_net_ledger', table_date, act_no FROM early_net_ledger
    UNION ALL SELECT 'pass_through_early', table_date, act_no FROM pass_through_early
    UNION ALL SELECT 'pass_through', table_date, act_no FROM pass_through
), wanted AS (
    SELECT unnest(['net_ledger', 'early_net_ledger', 'pass_through_early', 'pass_through']) AS list_name, d AS table_date
    FROM run_dates
)
SELECT list_name, table_date, count(stored.list_name) AS row_count, count(DISTINCT nullif(act_no, '')) AS account_count
FROM wanted LEFT JOIN stored USING (list_name, table_date)
GROUP BY ALL
