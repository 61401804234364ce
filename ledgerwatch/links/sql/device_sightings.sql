-- What each step d adds to the device registry. Nothing ever leaves it.
SELECT table_date AS d, device_id, act_no, last_used FROM shared_device_accounts
UNION ALL
SELECT d, device_id, opened_act, log_req_date FROM logins_at l
WHERE log_req_date = d - 1 AND opened_act IS NOT NULL
  AND EXISTS (SELECT 1 FROM shared_device_accounts s WHERE s.device_id = l.device_id AND s.table_date < d)
