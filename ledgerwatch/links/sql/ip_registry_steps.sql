-- The IP registry after each step.
SELECT step, ip, count(*) FILTER (channel = 'app') > 0 AS via_app, count(*) FILTER (channel = 'web') > 0 AS via_web,
    min(d) AS first_listed, max(last_used) AS last_used,
    string_agg(DISTINCT s.act_no, ',' ORDER BY s.act_no) AS accounts,
    count(DISTINCT s.act_no) FILTER (marked) AS marked_count,
    count(DISTINCT s.act_no) FILTER (status = 'B') AS warned_count,
    count(DISTINCT s.act_no) FILTER (warn_mark <> 'B' AND status IN $CLOSED) AS closed_count,
    count(DISTINCT s.act_no) FILTER (warn_mark <> 'B' AND status IN ('A', 'F')) AS frozen_count,
    count(DISTINCT s.act_no) FILTER (warn_mark <> 'B' AND status = 'C') AS controlled_count,
    count(DISTINCT s.act_no) FILTER (derived) AS derived_count,
    count(DISTINCT s.act_no) AS account_count
FROM ip_sightings s LEFT JOIN warning_status w ON w.table_date = step AND w.act_no = s.act_no
GROUP BY ALL
