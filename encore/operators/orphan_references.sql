-- Rows whose non-NULL reference names no row of the referenced table.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1)
SELECT 'invoice' AS source_table, invoice_id AS source_key, 'customer_id' AS column_name, customer_id AS missing_id
FROM ci WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM store_customer)
UNION ALL
SELECT 'invoice_line', invoice_line_id, 'invoice_id', invoice_id
FROM cl WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoice)
UNION ALL
SELECT 'invoice_line', invoice_line_id, 'track_id', track_id
FROM cl WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track)
UNION ALL
SELECT 'track', track_id, 'album_id', album_id
FROM track WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM album)
UNION ALL
SELECT 'track', track_id, 'genre_id', genre_id
FROM track WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genre)
UNION ALL
SELECT 'track', track_id, 'media_type_id', media_type_id
FROM track WHERE media_type_id IS NOT NULL AND media_type_id NOT IN (SELECT media_type_id FROM media_type)
UNION ALL
SELECT 'album', album_id, 'artist_id', artist_id
FROM album WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artist)
