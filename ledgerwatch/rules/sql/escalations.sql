-- The morning's and the evening's escalations, before suppression.
WITH flagged AS (
    SELECT table_date, act_no, remark FROM segment_cashout UNION SELECT table_date, act_no, remark FROM segment_cashout_early
    UNION SELECT table_date, act_no, remark FROM pass_through UNION SELECT table_date, act_no, remark FROM pass_through_early
    UNION SELECT table_date, act_no, remark FROM midnight_cashout
    UNION SELECT table_date, act_no, remark FROM midnight_cashout_early
)
SELECT f.table_date, f.act_no, release_date, score, control_memo, status, coalesce(derived, false) AS derived,
    coalesce(warn_mark, '') AS warn_mark, remark
FROM flagged f
JOIN latest_scores s ON s.d = f.table_date AND s.act_no = f.act_no
LEFT JOIN warning_status w ON w.table_date = f.table_date AND w.act_no = f.act_no
WHERE release_date >= d - 30 AND score >= CASE WHEN control_memo IN $ESCALATION_DORMANCY THEN 70 ELSE 80 END
