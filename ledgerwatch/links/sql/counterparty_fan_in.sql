SELECT own_trans_acct AS counterparty, count(DISTINCT act_no) FILTER (cpu_date >= d - 6) AS recent_count,
    count(DISTINCT act_no) AS account_count, d AS table_date
FROM full_net JOIN run_dates ON cpu_date BETWEEN d - 179 AND d
WHERE d BETWEEN DATE '2026-02-18' AND DATE '2026-02-20' AND act_no <> '' AND own_trans_acct <> ''
  AND (inflow OR dr_flg = '1' AND func_code IN $TRANSFER_OUT) AND bnk_id IN ('700', '')
GROUP BY own_trans_acct, d HAVING recent_count >= 2
