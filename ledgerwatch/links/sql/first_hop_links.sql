SELECT DISTINCT own_trans_acct AS counterparty, CASE WHEN dr_flg = '1' THEN '<-' ELSE '->' END AS direction,
    act_no AS source, status AS source_status
FROM full_net p JOIN report_status USING (act_no)
WHERE status IN ('B', 'C') AND p.table_date BETWEEN DATE '2026-02-20' - 30 AND DATE '2026-02-20' AND func_code IN $HOP
  AND txn_type <> '10' AND txn_name IS DISTINCT FROM '轉存簿' AND regexp_full_match(own_trans_acct, '[0-9]{12}')
