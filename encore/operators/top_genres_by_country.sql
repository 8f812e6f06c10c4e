-- The two best-selling genre names of every market but the USA, ties kept.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
tg AS (
  SELECT i.billing_country, g.name AS genre_name, sum(l.unit_price * l.quantity) AS genre_sales_country
  FROM cl AS l JOIN ci AS i ON l.invoice_id = i.invoice_id
  JOIN track AS t ON l.track_id = t.track_id
  JOIN genre AS g ON t.genre_id = g.genre_id
  WHERE i.billing_country IS NOT NULL AND i.billing_country <> 'USA'
  GROUP BY i.billing_country, g.name
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY billing_country ORDER BY genre_sales_country DESC) AS rnk FROM tg
)
SELECT billing_country, genre_name, genre_sales_country, rnk FROM ranked WHERE rnk <= 2
