SELECT * FROM midnight_hits WHERE remark = 'earlyjob'
