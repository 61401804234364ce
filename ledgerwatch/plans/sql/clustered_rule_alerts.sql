SELECT rule_name, act_no FROM account_alerts
WHERE table_date = DATE '2026-02-20' AND rule_name IN ('segment_cashout', 'round_amount_cashout', 'pass_through',
    'rapid_cashout', 'virtual_account_burst', 'virtual_account_drain', 'segment_cashout_early', 'pass_through_early')
