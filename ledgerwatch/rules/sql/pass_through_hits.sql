-- Both feeds' hits, before suppression.
SELECT feed, table_date, act_no, greatest(closing, 0) AS closing, large_in_count, large_in_total, atm_count, atm_total,
    out_total, RATIO(out_total; large_in_total) AS out_ratio
FROM day_flows JOIN run_dates ON d = table_date
WHERE closing <= 1000 AND (
    atm_count BETWEEN 2 AND 3 AND atm_total BETWEEN 68840 AND 100120 AND out_total BETWEEN 94000 AND 106000
        AND out_ratio BETWEEN 0.61 AND 1.22
        AND (large_in_count = 2 AND large_in_total BETWEEN 79682 AND 99999
            OR large_in_count BETWEEN 3 AND 8 AND large_in_total BETWEEN 79682 AND 123492)
    OR atm_count BETWEEN 4 AND 10 AND atm_total BETWEEN 99776 AND 100045 AND large_in_count BETWEEN 2 AND 3
        AND large_in_total BETWEEN 83058 AND 102600 AND out_ratio BETWEEN 0.97 AND 1.55)
