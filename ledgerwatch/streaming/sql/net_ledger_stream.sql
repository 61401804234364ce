SELECT * EXCLUDE (func_code, txn_name) FROM net_ledger
