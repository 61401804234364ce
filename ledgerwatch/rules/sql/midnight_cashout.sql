SELECT * FROM midnight_hits h
WHERE remark = ''
  AND NOT EXISTS (SELECT 1 FROM midnight_cashout_early e WHERE e.act_no = h.act_no AND e.table_date = h.table_date - 1)
