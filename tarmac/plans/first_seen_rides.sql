SELECT * FROM first_seen
