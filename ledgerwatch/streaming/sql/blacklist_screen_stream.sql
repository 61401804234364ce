SELECT channel, t.act_no, log_req_date, log_req_time, trunc(txn_amt)::BIGINT AS txn_amt, ip, trns_in_bank, trns_in_act,
    count(*) AS listed_count, min(first_listed) AS first_listed
FROM transfers t JOIN ip_payee_blacklist b USING (ip, trns_in_bank, trns_in_act)
WHERE b.act_no <> t.act_no AND first_listed < log_req_date
GROUP BY transfer_no, channel, t.act_no, log_req_date, log_req_time, t.txn_amt, ip, trns_in_bank, trns_in_act
