-- Catalog tracks that no delivered line has sold.
SELECT track_id, name, album_id, media_type_id, genre_id, unit_price
FROM track AS t WHERE NOT EXISTS (SELECT 1 FROM invoice_line AS l WHERE l.track_id = t.track_id)
