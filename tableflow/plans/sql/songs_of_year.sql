SELECT * FROM songs WHERE year = 2000
