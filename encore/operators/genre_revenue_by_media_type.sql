-- Line revenue and units per billing country, genre and media type over the current feed.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1)
SELECT i.billing_country, g.genre_id, g.name AS genre_name, m.media_type_id, m.name AS media_type_name,
       sum(l.unit_price * l.quantity) AS revenue, sum(l.quantity) AS units
FROM cl AS l JOIN ci AS i ON l.invoice_id = i.invoice_id
JOIN track AS t ON t.track_id = l.track_id JOIN genre AS g ON g.genre_id = t.genre_id
JOIN media_type AS m ON m.media_type_id = t.media_type_id
GROUP BY i.billing_country, g.genre_id, g.name, m.media_type_id, m.name
