"""Input tables for the detection rules: net ledgers, histories, balances, profiles, warnings and logins."""
