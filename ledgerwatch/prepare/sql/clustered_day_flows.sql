SELECT * FROM account_day_flows
