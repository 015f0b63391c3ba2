SELECT * FROM songs WHERE popularity > 75 ORDER BY popularity DESC
