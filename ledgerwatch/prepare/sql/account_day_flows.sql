SELECT * EXCLUDE (feed) FROM day_flows WHERE feed = 'full'
