WITH states AS (
    SELECT 'device' AS kind, device_id AS entity, step, accounts, first_listed, last_used, marked_count, account_count
    FROM device_registry_steps
    UNION ALL
    SELECT 'ip', ip, step, accounts, first_listed, last_used, marked_count, account_count FROM ip_registry_steps
), members AS (
    SELECT kind, entity, act_no, count(*) AS seen, max(step) AS last_step
    FROM (SELECT *, unnest(string_split(accounts, ',')) AS act_no FROM states WHERE step >= DATE '2026-02-19')
    GROUP BY ALL
)
SELECT m.kind, m.entity, act_no,
    CASE WHEN seen = 2 THEN 'kept' WHEN last_step = DATE '2026-02-20' THEN 'joined' ELSE 'expired' END AS change,
    first_listed, last_used, marked_count, account_count
FROM members m LEFT JOIN states s ON s.kind = m.kind AND s.entity = m.entity AND s.step = DATE '2026-02-20'
