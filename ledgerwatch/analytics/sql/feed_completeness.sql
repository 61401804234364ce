WITH loaded AS (
    SELECT * FROM (
        SELECT 'ledger' AS feed, table_date FROM ledger
        UNION ALL SELECT 'early_ledger', table_date FROM early_ledger
        UNION ALL SELECT 'warning_flags', table_date FROM warning_flags
        UNION ALL SELECT 'account_changes', table_date FROM account_changes
        UNION ALL SELECT 'channel_log', table_date FROM channel_log
        UNION ALL SELECT 'model_scores', table_date FROM model_scores
    ) WHERE table_date IN (SELECT d FROM run_dates)
), counted AS (
    SELECT feed, d, coalesce(sum(n) FILTER (table_date = d), 0)::BIGINT AS row_count,
        sum(n) FILTER (table_date BETWEEN d - 7 AND d - 1) AS rows_before, least(7, d - min(table_date)) AS days_before
    FROM (SELECT *, count(*) AS n FROM loaded GROUP BY ALL) JOIN run_dates ON table_date <= d
    GROUP BY feed, d
)
SELECT feed, d AS table_date, row_count, RATIO(100 * row_count * days_before; rows_before) AS pct_of_usual FROM counted
