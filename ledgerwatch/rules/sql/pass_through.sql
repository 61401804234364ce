SELECT * EXCLUDE (feed), '' AS remark FROM pass_through_hits h
WHERE feed = 'full'
  AND NOT EXISTS (SELECT 1 FROM pass_through_early e WHERE e.act_no = h.act_no AND e.table_date = h.table_date - 1)
