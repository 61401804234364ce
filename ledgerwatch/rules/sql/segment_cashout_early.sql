SELECT * EXCLUDE (feed), 'earlyjob' AS remark FROM segment_hits WHERE feed = 'early'
