-- One row per alert of the rules that flag an account by its postings.
SELECT 'segment_cashout' AS rule_name, table_date, act_no FROM segment_cashout
UNION ALL SELECT 'round_amount_cashout', table_date, act_no FROM round_amount_cashout
UNION ALL SELECT 'pass_through', table_date, act_no FROM pass_through
UNION ALL SELECT 'midnight_cashout', table_date, act_no FROM midnight_cashout
UNION ALL SELECT 'rapid_cashout', table_date, act_no FROM rapid_cashout
UNION ALL SELECT 'paired_cashout', table_date, act_no FROM paired_cashout
UNION ALL SELECT 'micro_reversals', table_date, act_no FROM micro_reversals
UNION ALL SELECT 'probe_deposit', table_date, act_no FROM probe_deposit
UNION ALL SELECT 'virtual_account_burst', table_date, act_no FROM virtual_account_burst
UNION ALL SELECT 'virtual_account_drain', table_date, act_no FROM virtual_account_drain
UNION ALL SELECT 'segment_cashout_early', table_date, act_no FROM segment_cashout_early
UNION ALL SELECT 'pass_through_early', table_date, act_no FROM pass_through_early
UNION ALL SELECT 'midnight_cashout_early', table_date, act_no FROM midnight_cashout_early
UNION ALL SELECT 'paired_cashout_early', table_date, act_no FROM paired_cashout_early
