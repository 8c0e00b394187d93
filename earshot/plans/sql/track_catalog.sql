SELECT * FROM tracks
