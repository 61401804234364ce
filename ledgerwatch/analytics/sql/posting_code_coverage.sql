SELECT func_code, dr_flg,
    CASE WHEN inflow THEN 'inflow' WHEN atm THEN 'atm' WHEN outflow THEN 'outflow' ELSE 'unlisted' END AS flow_class,
    count(*) AS posting_count, count(*) FILTER (amount > 2000) AS large_count,
    count(*) FILTER (amount % 1000 = 0) AS round_count, coalesce(sum(amount), 0)::BIGINT AS amount_total
FROM postings WHERE feed = 'full' GROUP BY ALL
