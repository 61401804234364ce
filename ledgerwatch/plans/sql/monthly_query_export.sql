SELECT seq_id, date_trunc('month', cpu_date)::DATE AS export_month, cpu_date, nullif(act_no, '') AS act_no,
    nullif(own_trans_acct, '') AS own_trans_acct, nullif(dr_flg, '') AS dr_flg, txn_amt, nullif(txn_memo, '') AS txn_memo
FROM ledger_rows WHERE cpu_date IS NOT NULL
