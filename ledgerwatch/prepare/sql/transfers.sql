SELECT *, row_number() OVER () AS transfer_no FROM channel_log_rows WHERE result_flg = '0' AND txn_amt >= 1 AND act_no <> ''
