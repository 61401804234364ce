WITH matched AS (
    SELECT cpu_date, ts, act_no, func_code, dr_flg, txn_amt, ps_bal FROM postings WHERE feed = 'early'
    INTERSECT ALL
    SELECT cpu_date, ts, act_no, func_code, dr_flg, txn_amt, ps_bal FROM postings WHERE feed = 'full'
)
SELECT cpu_date, count(*) FILTER (feed = 'early') AS early_count, count(*) FILTER (feed = 'full') AS full_count,
    count(*) FILTER (feed = 'both') AS matched_count, early_count - matched_count AS early_only_count,
    full_count - matched_count AS full_only_count, RATIO(100 * matched_count; full_count) AS coverage_pct
FROM (SELECT cpu_date, feed FROM postings UNION ALL SELECT cpu_date, 'both' FROM matched)
WHERE cpu_date IS NOT NULL
GROUP BY cpu_date
