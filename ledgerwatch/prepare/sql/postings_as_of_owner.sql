SELECT p.seq_id, p.act_no, p.cpu_date, p.txn_amt, a.cust_key, a.status_pba_code, a.pba_int_code,
    a.valid_from AS account_valid_from, c.ocup_code, c.nation_code, c.valid_from AS customer_valid_from
FROM full_net p
LEFT JOIN account_history a
    ON a.act_no = p.act_no AND a.valid_from <= p.cpu_date AND p.cpu_date < coalesce(a.valid_to, DATE 'infinity')
LEFT JOIN customer_history c
    ON c.cust_key = a.cust_key AND c.valid_from <= p.cpu_date AND p.cpu_date < coalesce(c.valid_to, DATE 'infinity')
