-- For each reversal that has one, the best of all its candidates.
SELECT r.feed, r.seq_id, o.seq_id AS original_seq_id, date_diff('second', o.ts, r.ts) AS gap_seconds,
    coalesce(o.txn_name = r.txn_name, false)::INT + coalesce(o.channel_flg = r.channel_flg, false)::INT
        + coalesce(o.func_code = r.func_code, false)::INT + coalesce(o.cd_flg = r.cd_flg, false)::INT AS agreement,
    o.table_date = r.table_date AS same_batch
FROM postings r
JOIN postings o ON o.feed = r.feed AND o.act_no = r.act_no AND o.txn_amt = r.txn_amt AND o.cur = r.cur
    AND o.dr_flg <> r.dr_flg AND o.ts <= r.ts AND o.table_date BETWEEN r.table_date - 3 AND r.table_date
WHERE r.reversal
QUALIFY row_number() OVER (PARTITION BY r.feed, r.seq_id ORDER BY o.ts DESC, agreement DESC, o.seq_id DESC) = 1
