WITH limits (bands, measure, low, high) AS (
    VALUES ([1], 'large_in_count', 2, 2), ([2], 'large_in_count', 3, 8), ([3], 'large_in_count', 2, 3),
        ([1], 'large_in_total', 79682, 99999), ([2], 'large_in_total', 79682, 123492), ([3], 'large_in_total', 83058, 102600),
        ([1, 2], 'atm_count', 2, 3), ([3], 'atm_count', 4, 10),
        ([1, 2], 'atm_total', 68840, 100120), ([3], 'atm_total', 99776, 100045), ([1, 2], 'out_total', 94000, 106000),
        ([1, 2], 'out_ratio', 0.61, 1.22), ([3], 'out_ratio', 0.97, 1.55), ([1, 2, 3], 'closing', 0, 1000)
), figures AS (
    SELECT table_date, act_no,
        unnest(['large_in_count', 'large_in_total', 'atm_count', 'atm_total', 'out_total', 'out_ratio', 'closing']) AS measure,
        unnest([large_in_count, large_in_total, atm_count, atm_total, out_total, RATIO(out_total; large_in_total),
            greatest(closing, 0)]) AS value
    FROM account_day_flows JOIN run_dates ON d = table_date
)
SELECT table_date, act_no, band, min(measure) AS missed, min(value) AS value
FROM figures f JOIN (SELECT *, unnest(bands) AS band FROM limits) USING (measure)
WHERE value NOT BETWEEN low AND high
  AND NOT EXISTS (SELECT 1 FROM pass_through_hits h WHERE feed = 'full' AND h.table_date = f.table_date AND h.act_no = f.act_no)
GROUP BY ALL HAVING count(*) = 1
