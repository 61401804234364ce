SELECT table_date, act_no[1:6] AS branch, count(*) AS flagged_count, count(*) FILTER (effective_mark = 'B') AS marked_count,
    count(*) FILTER (status = 'C') AS controlled_count, count(*) FILTER (warn_date >= table_date - 30) AS recently_warned_count
FROM warning_status WHERE table_date = (SELECT max(table_date) FROM warning_flags) GROUP BY ALL
