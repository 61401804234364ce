-- The morning's and the evening's hits, before suppression.
WITH used AS (
    SELECT '' AS remark, d, d - 2 AS first_day, p.* FROM run_dates JOIN full_net p ON cpu_date BETWEEN d - 2 AND d - 1
    UNION ALL
    SELECT 'earlyjob', d, d - 1, p.* FROM run_dates JOIN net_postings p ON cpu_date BETWEEN d - 1 AND d
    WHERE feed = 'full' AND table_date <= d
       OR feed = 'early' AND table_date = d AND NOT EXISTS (
            SELECT 1 FROM full_net f
            WHERE f.table_date <= p.table_date AND f.act_no = p.act_no AND f.cpu_date = p.cpu_date
              AND (f.ts, f.func_code, f.dr_flg, f.txn_amt, f.ps_bal)
                  IS NOT DISTINCT FROM (p.ts, p.func_code, p.dr_flg, p.txn_amt, p.ps_bal))
), parts AS (
    SELECT *, cpu_date = first_day AS by_day, cpu_date > first_day AND ts::TIME <= TIME '01:00:00' AS by_night
    FROM used WHERE act_no <> ''
)
SELECT d AS table_date, act_no, first_day,
    sum(amount) FILTER (by_day AND atm)::BIGINT AS day_atm_total,
    sum(amount) FILTER (by_day AND inflow)::BIGINT AS day_in_total,
    count(*) FILTER (by_night AND atm) AS night_atm_count,
    sum(amount) FILTER (by_night AND atm)::BIGINT AS night_atm_total,
    greatest(last(balance ORDER BY ts, feed = 'early', seq_id) FILTER (by_night), 0) AS night_balance,
    remark
FROM parts
GROUP BY d, act_no, first_day, remark
HAVING day_atm_total BETWEEN 85000 AND 100050 AND day_in_total BETWEEN 10000 AND 205625 AND night_atm_count BETWEEN 1 AND 7
   AND night_atm_total BETWEEN 100 AND 100035 AND night_balance BETWEEN 0 AND 79773
