-- All logins, resolved for each run date d of the watchlists.
WITH active AS (
    SELECT d, id, act_no FROM accounts_at
    WHERE id <> '' AND (status_pba_code NOT IN $CLOSED OR last_tx_date > d - 89)
    QUALIFY row_number() OVER (PARTITION BY d, id ORDER BY last_tx_date DESC NULLS LAST, act_no DESC) = 1
), opened AS (
    SELECT d, id, act_no, is_valid_act_flg FROM accounts_at
    WHERE id <> '' AND status_pba_code NOT IN $CLOSED
    QUALIFY row_number() OVER (PARTITION BY d, id ORDER BY open_date DESC NULLS LAST, act_no DESC) = 1
)
SELECT l.d, channel, log_req_date, ip, device_id, trusted,
    CASE WHEN trusted THEN nullif(l.act_no, '') ELSE a.act_no END AS active_act,
    CASE WHEN trusted THEN nullif(l.act_no, '') WHEN o.is_valid_act_flg = 'Y' THEN o.act_no END AS opened_act
FROM (SELECT *, unnest([DATE '2026-02-18', DATE '2026-02-19', DATE '2026-02-20']) AS d FROM logins) l
LEFT JOIN active a ON a.d = l.d AND a.id = l.id
LEFT JOIN opened o ON o.d = l.d AND o.id = l.id
