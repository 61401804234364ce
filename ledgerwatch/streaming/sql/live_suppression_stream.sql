SELECT * EXCLUDE (remark) FROM pass_through
