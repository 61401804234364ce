-- The device registry after each of its last two steps.
SELECT step, device_id, min(d) AS first_listed, max(last_used) AS last_used,
    string_agg(DISTINCT s.act_no, ',' ORDER BY s.act_no) AS accounts,
    count(DISTINCT s.act_no) FILTER (marked) AS marked_count,
    count(DISTINCT s.act_no) FILTER (status = 'B') AS warned_count,
    count(DISTINCT s.act_no) FILTER (status IN $CLOSED) AS closed_count,
    count(DISTINCT s.act_no) FILTER (status IN ('A', 'F')) AS frozen_count,
    count(DISTINCT s.act_no) FILTER (status = 'C') AS controlled_count,
    count(DISTINCT s.act_no) FILTER (derived) AS derived_count,
    count(DISTINCT s.act_no) AS account_count
FROM (SELECT *, unnest([DATE '2026-02-19', DATE '2026-02-20']) AS step FROM device_sightings) s
LEFT JOIN warning_status w ON w.table_date = step AND w.act_no = s.act_no
WHERE d <= step
GROUP BY ALL
