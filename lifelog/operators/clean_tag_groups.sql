SELECT * FROM clean_tag_groups
