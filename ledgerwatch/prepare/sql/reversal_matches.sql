SELECT seq_id, table_date, act_no, txn_amt, original_seq_id, gap_seconds, agreement, coalesce(same_batch, false) AS same_batch
FROM postings LEFT JOIN originals USING (feed, seq_id)
WHERE feed = 'full' AND reversal
