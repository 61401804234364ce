SELECT freq, batch, count(*) AS row_count, max(inserted_at) AS last_inserted
FROM (
    SELECT 'daily' AS freq, notify_date[1:8] AS batch, notify_date[1:8] AS first_day, '20260125' AS mark, inserted_at
    FROM alert_notices_rows
    UNION ALL
    SELECT 'monthly', notify_date[1:6], notify_date[1:6] || '01', '202512', inserted_at FROM alert_notices_rows
)
WHERE regexp_full_match(first_day, '[0-9]{8}') AND try_strptime(first_day, '%Y%m%d') IS NOT NULL AND batch > mark
GROUP BY ALL
