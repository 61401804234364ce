SELECT * REPLACE (coalesce(id, '') AS id, coalesce(id_dup_no, '') AS id_dup_no),
    upper(sha256(coalesce(id, '') || '|' || coalesce(id_dup_no, ''))) AS cust_key
FROM account_master_rows
WHERE act_no <> ''
QUALIFY seq_id = max(seq_id) OVER (PARTITION BY table_date, act_no)
