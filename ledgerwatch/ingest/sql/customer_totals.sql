-- The plaintext join that the join on ciphertexts has to equal.
SELECT id, count(DISTINCT act_no) AS account_count, count(p.seq_id) AS posting_count,
    coalesce(sum(txn_amt), 0)::DECIMAL(18, 2) AS amount_total
FROM accounts_at LEFT JOIN ledger_rows p USING (act_no)
WHERE d = DATE '2026-02-20' AND id <> ''
GROUP BY id
