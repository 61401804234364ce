SELECT seq_id, table_date, cpu_date, ts, act_no, func_code, dr_flg, txn_amt, ps_bal, txn_name
FROM net_postings WHERE feed = 'early'
