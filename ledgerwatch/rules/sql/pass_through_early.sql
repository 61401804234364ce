SELECT * EXCLUDE (feed, out_ratio), 'earlyjob' AS remark FROM pass_through_hits WHERE feed = 'early'
