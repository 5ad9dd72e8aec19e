SELECT * FROM clean_moods
