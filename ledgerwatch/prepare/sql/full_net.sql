SELECT * FROM net_postings WHERE feed = 'full'
