SELECT * FROM details
