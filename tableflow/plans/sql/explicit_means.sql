SELECT avg(danceability) AS avg_danceability, avg(energy) AS avg_energy
FROM songs WHERE explicit
