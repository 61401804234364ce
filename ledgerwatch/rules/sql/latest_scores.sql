-- For each run date d, each account's most recent score of its most recent release.
SELECT d, act_no, release_date, score, coalesce(control_memo, '') AS control_memo
FROM run_dates JOIN release_score ON table_date BETWEEN d - 30 AND d
QUALIFY row_number() OVER (PARTITION BY d, act_no ORDER BY release_date DESC, table_date DESC) = 1
