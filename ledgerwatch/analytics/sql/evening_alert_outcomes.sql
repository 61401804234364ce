SELECT table_date, count(*) FILTER (sent AND due) AS confirmed_count, count(*) FILTER (due IS NULL) AS unconfirmed_count,
    count(*) FILTER (sent IS NULL) AS morning_only_count
FROM (SELECT table_date, act_no, true AS sent FROM pass_through_early)
FULL JOIN (SELECT table_date - 1 AS table_date, act_no, true AS due FROM pass_through_hits WHERE feed = 'full')
    USING (table_date, act_no)
WHERE table_date BETWEEN DATE '2025-11-01' AND DATE '2026-02-21'
GROUP BY table_date
