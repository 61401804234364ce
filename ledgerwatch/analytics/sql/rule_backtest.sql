WITH leads AS (
    SELECT *, (SELECT min(warn_date) - a.table_date FROM warning_flags_rows w
               WHERE w.act_no = a.act_no AND warn_mark = 'B' AND is_valid_act_flg = 'Y'
                 AND warn_date BETWEEN a.table_date AND a.table_date + 30) AS lead_days
    FROM account_alerts a
), every_rule AS (
    SELECT unnest(['segment_cashout', 'round_amount_cashout', 'pass_through', 'midnight_cashout', 'rapid_cashout',
        'paired_cashout', 'micro_reversals', 'probe_deposit', 'virtual_account_burst', 'virtual_account_drain',
        'segment_cashout_early', 'pass_through_early', 'midnight_cashout_early', 'paired_cashout_early']) AS rule_name
)
SELECT rule_name, count(act_no) AS alert_count, count(DISTINCT act_no) AS account_count, count(lead_days) AS confirmed_count,
    RATIO(100 * confirmed_count; alert_count) AS precision_pct, avg(lead_days) AS mean_lead_days
FROM every_rule LEFT JOIN leads USING (rule_name)
GROUP BY rule_name
