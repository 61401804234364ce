-- Both ledger feeds, with each posting's time, whole amounts and kind.
SELECT *,
    CASE WHEN regexp_full_match(txn_time, '[0-9]{1,6}')
          AND lpad(txn_time, 6, '0')[1:2] < '24' AND lpad(txn_time, 6, '0')[3:4] < '60' AND lpad(txn_time, 6, '0')[5:6] < '60'
         THEN cpu_date + try_strptime(lpad(txn_time, 6, '0'), '%H%M%S')::TIME END AS ts,
    trunc(txn_amt)::BIGINT AS amount,
    trunc(ps_bal)::BIGINT AS balance,
    dr_flg = '0' AND func_code IN $INFLOW AS inflow,
    dr_flg = '1' AND func_code IN $OUTFLOW AS outflow,
    dr_flg = '1' AND func_code IN $ATM AS atm,
    coalesce(contains(txn_name, '沖'), false) AS reversal
FROM (SELECT 'full' AS feed, * FROM ledger_rows UNION ALL SELECT 'early', * FROM early_ledger_rows)
