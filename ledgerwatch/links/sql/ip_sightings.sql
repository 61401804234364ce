-- The sightings that the IP registry remembers after each step, with the step d that added them.
WITH RECURSIVE offered AS (
    SELECT table_date AS d, trace_value AS ip, act_no, trace_date AS last_used, channel FROM trace_ip_device
    WHERE report_type = 'SHARED_IP'
    UNION ALL
    SELECT d, ip, opened_act, log_req_date, NULL FROM logins_at
    WHERE opened_act IS NOT NULL AND log_req_date = CASE channel WHEN 'app' THEN d - 1 ELSE d END
), remembered AS (
    SELECT DATE '2026-02-17' AS step, NULL::DATE AS d, NULL::VARCHAR AS ip, NULL::VARCHAR AS act_no,
        NULL::DATE AS last_used, NULL::VARCHAR AS channel
    UNION ALL
    SELECT s.* FROM (
        SELECT * REPLACE (step + 1 AS step) FROM remembered
        UNION
        SELECT o.d, o.* FROM offered o JOIN remembered r
            ON o.d = r.step + 1 AND r.ip IS NOT DISTINCT FROM CASE WHEN o.channel IS NULL THEN o.ip END
        WHERE o.ip IS NOT NULL
    ) s LEFT JOIN warning_status w ON w.table_date = step AND w.act_no = s.act_no
    WHERE step <= DATE '2026-02-20'
    QUALIFY ip IS NULL OR bool_or(marked) OVER (PARTITION BY ip) AND max(last_used) OVER (PARTITION BY ip) >= step - 89
)
SELECT * FROM remembered WHERE ip IS NOT NULL
