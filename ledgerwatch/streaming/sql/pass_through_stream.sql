SELECT table_date, act_no, remark, closing, large_in_count, large_in_total, atm_count, atm_total, out_total
FROM (SELECT * FROM pass_through_early UNION ALL BY NAME SELECT * FROM pass_through)
