SELECT * EXCLUDE (d) FROM profiles WHERE d = DATE '2026-02-20'
