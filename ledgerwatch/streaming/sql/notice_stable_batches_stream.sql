WITH dated AS (
    SELECT try_strptime(notify_date[1:8], '%Y%m%d')::DATE AS batch_date, inserted_at FROM alert_notices_rows
    WHERE regexp_matches(notify_date, '^[0-9]{8}') AND year(batch_date) > 0
), polls AS (
    SELECT DISTINCT batch_date, time_bucket(INTERVAL 300 SECONDS, inserted_at) + to_seconds(unnest([0, 300, 600])) AS poll FROM dated
), counted AS (
    SELECT batch_date, poll, count(*) FILTER (inserted_at <= poll) AS row_count,
        count(*) FILTER (inserted_at <= poll - INTERVAL 300 SECONDS) AS count_before
    FROM polls JOIN dated USING (batch_date) GROUP BY ALL
), settled AS (
    SELECT batch_date, min(poll) FILTER (row_count = count_before) AS released_at, min(poll) AS first_seen,
        min(row_count) FILTER (row_count = count_before) AS row_count
    FROM counted WHERE row_count > 0 GROUP BY batch_date
)
SELECT *, date_diff('second', first_seen, released_at) > 7200 AS stalled FROM settled s
WHERE NOT EXISTS (SELECT 1 FROM settled l WHERE l.batch_date > s.batch_date AND l.released_at < s.released_at)
