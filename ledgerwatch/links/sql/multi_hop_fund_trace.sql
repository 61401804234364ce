WITH RECURSIVE paid AS (
    SELECT DISTINCT act_no AS payer, own_trans_acct AS payee FROM full_net
    WHERE dr_flg = '1' AND table_date BETWEEN DATE '2026-02-20' - 30 AND DATE '2026-02-20' AND func_code IN $HOP
      AND bnk_id IN ('700', '') AND act_no <> '' AND regexp_full_match(own_trans_acct, '[0-9]{12}')
), reached (act_no, hops, origin) USING KEY (act_no) AS (
    SELECT act_no, 0, act_no FROM report_status WHERE status IN ('B', 'C')
    UNION ALL
    SELECT payee, min(hops) + 1, min(origin) FROM reached JOIN paid ON payer = act_no
    WHERE payee NOT IN (SELECT act_no FROM recurring.reached)
    GROUP BY payee
)
SELECT * FROM reached
