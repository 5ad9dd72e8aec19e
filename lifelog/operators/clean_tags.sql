SELECT * FROM clean_tags
