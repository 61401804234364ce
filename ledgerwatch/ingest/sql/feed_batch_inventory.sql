WITH dated AS (
    SELECT 'ledger' AS feed, '' AS list_name, table_date, cpu_date AS event FROM ledger_rows
    UNION ALL SELECT 'early_ledger', '', table_date, cpu_date FROM early_ledger_rows
    UNION ALL SELECT 'customer_master', '', table_date, table_date FROM customer_master_rows
    UNION ALL SELECT 'account_master', '', table_date, table_date FROM account_master_rows
    UNION ALL SELECT 'warning_flags', '', table_date, table_date FROM warning_flags_rows
    UNION ALL SELECT 'account_changes', '', table_date, txn_date FROM account_changes_rows
    UNION ALL SELECT 'channel_log', '', table_date, log_req_date FROM channel_log_rows
    UNION ALL SELECT 'payee_registrations', '', table_date, table_date FROM payee_registrations_rows
    UNION ALL SELECT 'model_scores', '', table_date, table_date FROM model_scores_rows
    UNION ALL SELECT 'lookup_lists', list_name, table_date, event_date FROM lookup_lists_rows
)
SELECT feed, list_name, table_date, count(*) AS row_count, min(event) AS first_dated, max(event) AS last_dated
FROM dated GROUP BY ALL
