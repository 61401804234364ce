SELECT seq_id, act_no, ts, ps_bal, lag(seq_id) OVER day AS previous_seq_id,
    (ps_bal::DECIMAL(20, 2) - lag(ps_bal) OVER day
        - CASE dr_flg WHEN '0' THEN txn_amt WHEN '1' THEN -txn_amt END)::DECIMAL(20, 2) AS unexplained
FROM postings WHERE feed = 'full' AND act_no <> '' AND ts IS NOT NULL
WINDOW day AS (PARTITION BY act_no, cpu_date ORDER BY ts, seq_id)
QUALIFY unexplained <> 0
