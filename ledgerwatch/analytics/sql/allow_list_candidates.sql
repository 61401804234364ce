WITH used AS (
    SELECT DISTINCT act_no, unnest(['ip', 'device']) AS kind, unnest([ip, device_id]) AS entity FROM logins
    WHERE trusted AND act_no <> '' AND log_req_date BETWEEN DATE '2026-02-20' - 89 AND DATE '2026-02-20'
)
SELECT kind, entity, count(*) AS account_count, count(*) FILTER (marked) AS marked_count,
    RATIO(100 * marked_count; account_count) AS marked_pct
FROM used LEFT JOIN report_status USING (act_no)
WHERE entity <> '' AND NOT EXISTS (
    SELECT 1 FROM lookup_lists_rows
    WHERE list_name = 'allow_' || kind AND entry <> '' AND (entry = entity OR kind = 'ip' AND starts_with(entity, entry || '.')))
GROUP BY kind, entity HAVING account_count >= 10
