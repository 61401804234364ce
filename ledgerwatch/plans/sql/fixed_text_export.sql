SELECT 'control' AS layout, table_date, strftime(table_date, '%Y%m%d') || repeat(' ', 96) || act_no AS line FROM quick_withdrawal
UNION ALL SELECT 'referral', table_date, bnk_id || repeat(' ', 4) || payee FROM partner_bank_referrals
UNION ALL SELECT 'phone', table_date, phone || repeat(' ', 10) FROM senior_max_withdrawals WHERE phone IS NOT NULL
