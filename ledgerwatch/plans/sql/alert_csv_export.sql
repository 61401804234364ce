WITH exported AS (
    SELECT 'micro_reversals' AS list_name, table_date, act_no, counterparty_count AS priority FROM micro_reversals
    UNION ALL SELECT 'pass_through', table_date, act_no, 0 FROM pass_through
    UNION ALL SELECT 'pass_through_early', table_date, act_no, 0 FROM pass_through_early
    UNION ALL SELECT 'midnight_cashout', table_date, act_no, 0 FROM midnight_cashout
    UNION ALL SELECT 'midnight_cashout_early', table_date, act_no, 0 FROM midnight_cashout_early
    UNION ALL SELECT 'virtual_account_burst', table_date, act_no, 0 FROM virtual_account_burst
    UNION ALL SELECT 'virtual_account_drain', table_date, act_no, 0 FROM virtual_account_drain
)
SELECT list_name || '_EXPORT_' || strftime(table_date, '%Y%m%d') || '.csv' AS file_name,
    row_number() OVER (PARTITION BY list_name, table_date ORDER BY priority DESC, act_no) AS record_no,
    list_name, table_date, act_no
FROM exported
