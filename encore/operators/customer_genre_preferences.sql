-- Customer line revenue per genre, share of the customer's total and leading genres.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
cg AS (
  SELECT i.customer_id, g.genre_id, g.name AS genre_name, sum(l.unit_price * l.quantity) AS genre_revenue
  FROM cl AS l JOIN ci AS i ON l.invoice_id = i.invoice_id
  JOIN track AS t ON t.track_id = l.track_id JOIN genre AS g ON g.genre_id = t.genre_id
  GROUP BY i.customer_id, g.genre_id, g.name
),
w AS (SELECT *, sum(genre_revenue) OVER (PARTITION BY customer_id) AS tot,
             max(genre_revenue) OVER (PARTITION BY customer_id) AS best FROM cg)
SELECT customer_id, genre_id, genre_name, genre_revenue,
       CASE WHEN tot = 0 THEN NULL ELSE ((2 * (CAST((genre_revenue) * 100 AS HUGEINT)) * 10000 + (CAST((tot) * 100 AS HUGEINT))) // (2 * (CAST((tot) * 100 AS HUGEINT)))) / 10000.0 END AS share,
       coalesce(genre_revenue = best, false) AS is_top
FROM w
