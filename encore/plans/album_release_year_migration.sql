-- Every album row with an empty release year.
SELECT album_id, title, artist_id, CAST(NULL AS INTEGER) AS release_year FROM album
