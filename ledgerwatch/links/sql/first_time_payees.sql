SELECT act_no, coalesce(nullif(bnk_id, ''), '700') AS bnk_id, own_trans_acct AS payee, count(*) AS transfer_count,
    coalesce(sum(amount), 0)::BIGINT AS amount_total
FROM full_net
WHERE table_date <= DATE '2026-02-20' AND dr_flg = '1' AND func_code IN $TRANSFER_OUT
  AND act_no <> '' AND own_trans_acct <> ''
GROUP BY 1, 2, 3 HAVING min(table_date) = DATE '2026-02-20'
