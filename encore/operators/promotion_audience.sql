-- Reachable USA customers who bought the artist or genre of each album chosen for promotion.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
chosen AS (
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
demand AS (SELECT g.genre_id, g.name, sum(l.unit_price * l.quantity) AS genre_sales
FROM cl AS l JOIN ci AS i ON l.invoice_id = i.invoice_id
JOIN track AS t ON l.track_id = t.track_id
JOIN genre AS g ON t.genre_id = g.genre_id
WHERE i.billing_country = 'USA'
GROUP BY g.genre_id, g.name),
unsold AS (
  SELECT * FROM track AS t
  WHERE album_id IS NOT NULL AND genre_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM invoice_line AS l WHERE l.track_id = t.track_id)
),
price AS (SELECT album_id, genre_id, sum(unit_price) AS price FROM unsold GROUP BY album_id, genre_id),
score AS (
  SELECT p.album_id, sum(p.price * d.genre_sales) AS score
  FROM price AS p JOIN demand AS d ON p.genre_id = d.genre_id GROUP BY p.album_id
)
SELECT a.album_id, a.title AS album_title
FROM score AS s JOIN album AS a ON a.album_id = s.album_id
ORDER BY s.score DESC NULLS LAST, a.album_id LIMIT 3
),
albums AS (
  SELECT c.album_id, c.album_title, al.artist_id,
         (SELECT t.genre_id FROM track AS t WHERE t.album_id = c.album_id AND t.genre_id IS NOT NULL
            AND t.track_id NOT IN (SELECT track_id FROM invoice_line WHERE track_id IS NOT NULL)
          GROUP BY t.genre_id ORDER BY count(*) DESC, t.genre_id LIMIT 1) AS genre_id
  FROM chosen AS c JOIN album AS al USING (album_id)
),
lines AS (
  SELECT i.customer_id, al.artist_id, t.genre_id, coalesce(l.unit_price * l.quantity, 0) AS amount
  FROM cl AS l JOIN ci AS i USING (invoice_id) JOIN track AS t USING (track_id) LEFT JOIN album AS al ON al.album_id = t.album_id
  WHERE i.billing_country = 'USA'
),
spent AS (
  SELECT a.album_id, a.album_title, l.customer_id, coalesce(sum(amount) FILTER (l.artist_id = a.artist_id), 0) AS artist_spend,
         coalesce(sum(amount) FILTER (l.genre_id = a.genre_id), 0) AS genre_spend
  FROM albums AS a JOIN lines AS l ON l.artist_id = a.artist_id OR l.genre_id = a.genre_id GROUP BY ALL
)
SELECT album_id, album_title, customer_id, email, artist_spend, genre_spend,
       rank() OVER (PARTITION BY album_id ORDER BY artist_spend DESC, genre_spend DESC) AS rnk
FROM spent JOIN store_customer USING (customer_id)
WHERE (artist_spend > 0 OR genre_spend > 0) AND regexp_matches(email, '\S')
