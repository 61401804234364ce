-- Figures per batch and account: of each feed, and of the full feed's postings with a known direction.
SELECT feed, table_date, act_no,
    count(*) FILTER (inflow) AS in_count,
    coalesce(sum(amount) FILTER (inflow), 0)::BIGINT AS in_total,
    count(*) FILTER (inflow AND amount > 2000) AS large_in_count,
    coalesce(sum(amount) FILTER (inflow AND amount > 2000), 0)::BIGINT AS large_in_total,
    count(*) FILTER (inflow AND amount % 1000 = 0) AS round_in_count,
    coalesce(sum(amount) FILTER (inflow AND amount % 1000 = 0), 0)::BIGINT AS round_in_total,
    count(*) FILTER (atm) AS atm_count,
    coalesce(sum(amount) FILTER (atm), 0)::BIGINT AS atm_total,
    coalesce(sum(amount) FILTER (outflow), 0)::BIGINT AS out_total,
    min(ts) FILTER (inflow) AS first_in,
    min(ts) FILTER (atm) AS first_atm,
    coalesce(arg_min_null(CASE WHEN dr_flg = '0' THEN balance - amount ELSE balance + amount END, pos), 0) AS opening,
    coalesce(arg_max_null(balance, pos), 0) AS closing
FROM (SELECT * FROM net_postings UNION ALL SELECT * REPLACE ('directed' AS feed) FROM full_net WHERE dr_flg <> '')
WHERE act_no <> ''
GROUP BY ALL
