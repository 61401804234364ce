SELECT * REPLACE (CASE WHEN channel = 'app' THEN device_id END AS device_id), coalesce(is_valid_act_flg = 'Y', false) AS trusted
FROM channel_log_rows
WHERE result_flg = '0' AND (channel = 'app' AND func_code IN $APP_LOGIN OR channel = 'web' AND func_code IN $WEB_LOGIN)
