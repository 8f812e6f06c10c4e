-- Line revenue, units and invoices per purchase month and genre.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1)
SELECT date_trunc('month', i.invoice_date) AS month, g.genre_id, g.name AS genre_name,
       sum(l.unit_price * l.quantity) AS revenue, sum(l.quantity) AS units, count(DISTINCT i.invoice_id) AS invoices
FROM cl AS l JOIN ci AS i ON l.invoice_id = i.invoice_id
JOIN track AS t ON t.track_id = l.track_id JOIN genre AS g ON g.genre_id = t.genre_id
GROUP BY date_trunc('month', i.invoice_date), g.genre_id, g.name
