-- Both feeds' hits, before suppression.
SELECT feed, table_date, f.act_no, coalesce(age, 0) AS age, ocup_code, nation_code, is_foreign, status, large_in_count,
    large_in_total, atm_count, out_total, RATIO(out_total; large_in_total) AS out_ratio, closing
FROM day_flows f JOIN profiles p ON p.d = f.table_date AND p.act_no = f.act_no
WHERE closing <= 40000 AND (
    is_domestic AND large_in_count BETWEEN 2 AND 5 AND large_in_total BETWEEN 68178 AND 105994
        AND atm_count BETWEEN 3 AND 7 AND out_total BETWEEN 85000 AND 102047 AND out_ratio BETWEEN 0 AND 3.62
    OR is_foreign AND large_in_count BETWEEN 1 AND 8 AND large_in_total BETWEEN 86000 AND 102437
        AND atm_count BETWEEN 2 AND 8 AND out_total BETWEEN 90000 AND 101074 AND out_ratio BETWEEN 0.92 AND 1.01)
