SELECT seq_id AS in_seq_id, lead(seq_id) OVER batch AS atm_seq_id, table_date, act_no, ts AS in_ts, amount AS in_amt,
    lead(amount) OVER batch AS atm_amt, date_diff('second', ts, lead(ts) OVER batch) AS gap_seconds
FROM full_net
WHERE (inflow OR atm) AND amount > 2000 AND act_no <> '' AND ts IS NOT NULL AND txn_name IS DISTINCT FROM '行政院發'
WINDOW batch AS (PARTITION BY table_date, act_no ORDER BY ts, seq_id)
QUALIFY inflow AND lead(atm) OVER batch AND gap_seconds <= 1200
