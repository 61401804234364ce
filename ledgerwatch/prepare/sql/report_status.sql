SELECT * FROM warning_status WHERE table_date = DATE '2026-02-20'
