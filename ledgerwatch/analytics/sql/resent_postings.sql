SELECT cpu_date, ts, act_no, func_code, dr_flg, txn_amt, ps_bal, count(*) AS copy_count, min(seq_id) AS first_seq_id,
    min(table_date) AS first_loaded, max(table_date) AS last_loaded
FROM postings WHERE feed = 'full' AND act_no <> '' GROUP BY ALL HAVING copy_count > 1
