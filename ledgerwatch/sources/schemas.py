"""Explicit schemas for the feed tables. Schema inference is never used."""

MONEY_TYPE = "decimal(18,2)"

LEDGER_SCHEMA = f"""
    seq_id bigint, cpu_date date, txn_time string, act_no string, acct_nbr_ori string, func_code string,
    dr_flg string, txn_amt {MONEY_TYPE}, ps_bal {MONEY_TYPE}, cur string, txn_name string, txn_memo string,
    txn_type string, cd_flg string, channel_flg string, txn_brh string, bnk_id string, own_trans_acct string,
    is_102_act string, table_date date"""

SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "early_ledger": LEDGER_SCHEMA,
    "customer_master": """
        seq_id bigint, id string, id_dup_no string, id_type string, name string, birth_date string,
        ocup_code string, nation_code string, hand_tel string, email string, adr_fuzzy string, table_date date""",
    "account_master": f"""
        seq_id bigint, act_no string, id string, id_dup_no string, status_pba_code string, pba_int_code string,
        brh_no string, avl_bal {MONEY_TYPE}, open_date date, last_tx_date date, is_valid_act_flg string,
        table_date date""",
    "warning_flags": """
        act_no string, status_pba_code string, status_ectrl_flg string, warn_mark string, warn_date date,
        warn_release_date date, is_valid_act_flg string, table_date date""",
    "account_changes": """
        act_no string, func_code string, txm_memo string, txn_brh string, apply_code string, txn_date date,
        txn_time string, hand_tel string, email string, is_valid_act_flg string, table_date date""",
    "channel_log": f"""
        channel string, log_req_date date, log_req_time string, act_no string, id string, is_valid_act_flg string,
        ip string, device_id string, func_code string, result_flg string, txn_amt {MONEY_TYPE}, trns_in_bank string,
        trns_in_act string, comment_self string, comment_out string, trns_acc_tel string, trns_acc_email string,
        table_date date""",
    "payee_registrations": """
        act_no_out string, act_no_in string, ori_req_date date, apply_flg string, bank_no string,
        is_giro_act_flg boolean, table_date date""",
    "model_scores": """
        act_no string, oper_date date, act_fraud_score double, out_amt_atm_sum_div_7d_180d double,
        amt_sum_div_7d_180d double, in_amt_sum_div_7d_180d double, table_date date""",
    "lookup_lists": """
        list_name string, entry string, event_date date, event_time string, memo string, table_date date""",
    "alert_notices": """
        account string, id string, birthdate string, notify_date string, inserted_at timestamp_ntz""",
    "landing_files": """
        path string, site string, feed string, file_name string, modified_at timestamp_ntz, content binary""",
}

EVENT_DATE_COLUMNS = {
    "ledger": "cpu_date",
    "early_ledger": "cpu_date",
    "account_changes": "txn_date",
    "channel_log": "log_req_date",
    "lookup_lists": "event_date",
}
"""The event date column of each feed that is queried by event date."""

UNDATED_LISTS = ("allow_ip", "allow_device", "remote_branch")
"""The lookup lists that apply to every date. All others are daily lists of account numbers."""
