WITH warned AS (
    SELECT DISTINCT act_no, warn_date FROM warning_flags_rows JOIN run_dates ON d = warn_date
    WHERE warn_mark = 'B' AND is_valid_act_flg = 'Y' AND act_no <> ''
), beforehand AS (
    SELECT w.*, a.rule_name, a.table_date, min(a.table_date) OVER (PARTITION BY w.act_no, w.warn_date) AS first_alert
    FROM warned w LEFT JOIN account_alerts a ON a.act_no = w.act_no AND a.table_date BETWEEN warn_date - 30 AND warn_date
), alerted AS (
    SELECT act_no, warn_date, count(rule_name) = 0 AS is_missed, count(rule_name) AS alert_count, first_alert,
        coalesce(string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) FILTER (table_date = first_alert), '') AS first_rules
    FROM beforehand GROUP BY act_no, warn_date, first_alert
)
SELECT w.*, coalesce(sum(f.out_total), 0)::BIGINT AS out_total,
    coalesce(sum(f.out_total) FILTER (f.table_date > first_alert), 0)::BIGINT AS out_after_alert
FROM alerted w LEFT JOIN account_day_flows f ON f.act_no = w.act_no AND f.table_date BETWEEN warn_date - 30 AND warn_date
GROUP BY ALL
