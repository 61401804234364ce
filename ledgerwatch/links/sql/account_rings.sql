WITH RECURSIVE held AS (
    SELECT act_no, 'device:' || device_id AS value FROM logins
    WHERE trusted AND act_no <> '' AND device_id <> '' AND log_req_date BETWEEN DATE '2026-02-20' - 89 AND DATE '2026-02-20'
      AND NOT EXISTS (SELECT 1 FROM lookup_lists_rows WHERE list_name = 'allow_device' AND entry = device_id)
    UNION SELECT act_no, 'phone:' || phone FROM current_contacts
    UNION SELECT act_no, 'email:' || email FROM current_contacts
), linked AS (
    SELECT DISTINCT a.act_no AS one, b.act_no AS other FROM held a JOIN held b USING (value) WHERE a.act_no <> b.act_no
), smallest (act_no, ring_id) USING KEY (act_no) AS (
    SELECT DISTINCT one, one FROM linked
    UNION ALL
    SELECT other, min(s.ring_id) FROM smallest s JOIN linked ON one = s.act_no JOIN recurring.smallest r ON r.act_no = other
    WHERE s.ring_id < r.ring_id
    GROUP BY other
)
SELECT act_no, ring_id, count(*) OVER ring AS ring_size, count(*) FILTER (w.marked) OVER ring AS marked_count,
    coalesce(w.marked, false) AS marked
FROM smallest LEFT JOIN report_status w USING (act_no)
WINDOW ring AS (PARTITION BY ring_id)
