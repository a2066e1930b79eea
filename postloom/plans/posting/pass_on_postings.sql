SELECT * FROM postings WHERE feed = 'pass_on'
