SELECT act_no, count(*) AS alert_count, count(DISTINCT rule_name) AS rule_count, count(DISTINCT a.table_date) AS day_count,
    string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS rules, min(a.table_date) AS first_alert,
    max(a.table_date) AS last_alert, status, coalesce(w.marked, false) AS marked,
    row_number() OVER (ORDER BY rule_count DESC, alert_count DESC, act_no) AS case_rank
FROM account_alerts a LEFT JOIN report_status w USING (act_no)
GROUP BY act_no, status, w.marked
