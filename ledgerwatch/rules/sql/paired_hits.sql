-- Both feeds' hits, before suppression.
WITH used AS (
    SELECT * FROM net_postings WHERE txn_name IS DISTINCT FROM '行政院發'
), closings AS (
    SELECT feed, cpu_date, act_no, coalesce(arg_max_null(balance, pos), 0) AS closing FROM used GROUP BY ALL
), kept AS (
    SELECT *, inflow AND lead(atm) OVER day AND date_diff('second', ts, lead(ts) OVER day) <= 1200 AS paired,
        lead(amount) OVER day AS next_amount
    FROM used WHERE amount > 2000 AND (inflow OR atm)
    WINDOW day AS (PARTITION BY feed, cpu_date, act_no ORDER BY pos)
), figures AS (
    SELECT feed, cpu_date, act_no,
        count(*) FILTER (inflow) AS in_count,
        count(*) FILTER (inflow AND amount % 1000 <> 0 AND amount % 100 <> 85) AS odd_count,
        sum(amount) FILTER (inflow)::BIGINT AS in_total,
        sum(amount) FILTER (atm)::BIGINT AS atm_total,
        count(*) FILTER (paired) AS pair_count,
        sum(next_amount) FILTER (paired) AS withdrawn
    FROM kept GROUP BY ALL
)
SELECT feed, d AS table_date, p.act_no, age, ocup_code, nation_code, status, closing, in_count, odd_count, in_total,
    atm_total, pair_count
FROM figures f JOIN closings USING (feed, cpu_date, act_no) JOIN profiles p ON p.d = f.cpu_date AND p.act_no = f.act_no
WHERE closing <= 10000 AND in_count >= 3 AND odd_count >= 2 AND (pair_count >= 3 OR pair_count = 2 AND withdrawn >= 90000)
  AND NOT EXISTS (SELECT 1 FROM lookup_lists_rows l WHERE list_name = 'early_listed' AND entry = p.act_no AND l.table_date = d)
