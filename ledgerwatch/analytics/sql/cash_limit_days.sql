SELECT act_no, count(*) AS cash_days, count(*) FILTER (withdrawn >= 100000) AS limit_days,
    max(cpu_date) FILTER (withdrawn >= 100000) AS last_limit_day, max(withdrawn)::BIGINT AS busiest_day_total
FROM (
    SELECT act_no, cpu_date, sum(amount) AS withdrawn FROM full_net
    WHERE act_no <> '' AND cpu_date IS NOT NULL AND dr_flg = '1' AND func_code IN $CASH GROUP BY ALL
)
GROUP BY act_no HAVING limit_days > 0
