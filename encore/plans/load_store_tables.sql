-- Rows read, kept and quarantined per raw table.
WITH bad AS (
  SELECT 'store_customer' AS t, count(*) FILTER (WHERE customer_id IS NULL) AS q, count(*) AS n FROM store_customer
  UNION ALL
  SELECT 'invoice', count(*) FILTER (WHERE invoice_id IS NULL OR (customer_id IS NOT NULL
         AND customer_id NOT IN (SELECT customer_id FROM store_customer WHERE customer_id IS NOT NULL))), count(*)
  FROM invoice
  UNION ALL
  SELECT 'invoice_line', count(*) FILTER (WHERE invoice_line_id IS NULL
         OR (invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL))
         OR (track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track WHERE track_id IS NOT NULL))),
         count(*) FROM invoice_line
  UNION ALL
  SELECT 'track', count(*) FILTER (WHERE track_id IS NULL
         OR (album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM album WHERE album_id IS NOT NULL))
         OR (genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genre WHERE genre_id IS NOT NULL))
         OR (media_type_id IS NOT NULL AND media_type_id NOT IN
             (SELECT media_type_id FROM media_type WHERE media_type_id IS NOT NULL))), count(*) FROM track
  UNION ALL
  SELECT 'album', count(*) FILTER (WHERE album_id IS NULL
         OR (artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artist WHERE artist_id IS NOT NULL))),
         count(*) FROM album
  UNION ALL
  SELECT 'artist', count(*) FILTER (WHERE artist_id IS NULL), count(*) FROM artist
  UNION ALL
  SELECT 'genre', count(*) FILTER (WHERE genre_id IS NULL), count(*) FROM genre
  UNION ALL
  SELECT 'media_type', count(*) FILTER (WHERE media_type_id IS NULL), count(*) FROM media_type
)
SELECT t AS table_name, n AS rows_read, n - q AS rows_written, q AS rows_quarantined FROM bad
