-- The leading genres in the USA of its top ten artists.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
a AS (
  SELECT ar.artist_id, ar.name AS artist_name, sum(l.unit_price * l.quantity) AS total_rev
  FROM cl AS l JOIN ci AS i ON l.invoice_id = i.invoice_id
  JOIN track AS t ON t.track_id = l.track_id JOIN album AS al ON al.album_id = t.album_id
  JOIN artist AS ar ON ar.artist_id = al.artist_id
  WHERE i.billing_country = 'USA'
  GROUP BY ar.artist_id, ar.name
),
top AS (
SELECT * FROM (SELECT *, rank() OVER (ORDER BY total_rev DESC NULLS LAST) AS rnk FROM a) WHERE rnk <= 10
),
sold AS (
  SELECT al.artist_id, g.genre_id, g.name AS genre_name, sum(l.unit_price * l.quantity) AS genre_rev
  FROM cl AS l JOIN ci AS i USING (invoice_id) JOIN track AS t USING (track_id) JOIN album AS al USING (album_id) JOIN genre AS g ON g.genre_id = t.genre_id
  WHERE i.billing_country = 'USA' GROUP BY al.artist_id, g.genre_id, g.name
  QUALIFY rank() OVER (PARTITION BY al.artist_id ORDER BY genre_rev DESC NULLS LAST) = 1
)
SELECT top.*, genre_id, genre_name, genre_rev FROM top LEFT JOIN sold USING (artist_id)
