SELECT * EXCLUDE (d) FROM logins_at WHERE d = DATE '2026-02-20'
