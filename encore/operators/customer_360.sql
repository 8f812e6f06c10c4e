-- One row per account: profile, cohort, genre breadth, favourite track and lapsed flag.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
baskets AS (SELECT i.customer_id, i.invoice_id, count(*) AS n FROM ci AS i JOIN cl AS l ON l.invoice_id = i.invoice_id
            GROUP BY 1, 2),
basket AS (SELECT customer_id, sum(n) AS lines, count(*) AS k FROM baskets GROUP BY customer_id),
spend AS (SELECT customer_id, sum(total) AS total_spent, count(DISTINCT invoice_id) AS total_purchases,
                 max(invoice_date) AS last_purchase_date FROM ci GROUP BY customer_id),
profile AS (SELECT s.customer_id, s.total_spent, s.total_purchases, s.last_purchase_date,
                   ((2 * (b.lines) * 100 + (b.k)) // (2 * (b.k))) / 100.0 AS average_basket_size
            FROM spend AS s JOIN basket AS b ON b.customer_id = s.customer_id),
inv AS (
  SELECT i.invoice_id, i.customer_id, i.invoice_date
  FROM ci AS i JOIN store_customer AS c ON c.customer_id = i.customer_id
  WHERE EXISTS (SELECT 1 FROM cl AS l WHERE l.invoice_id = i.invoice_id)
),
rev AS (
  SELECT i.customer_id, sum(l.unit_price * l.quantity) AS spent
  FROM inv AS i JOIN cl AS l ON l.invoice_id = i.invoice_id GROUP BY i.customer_id
),
d AS (
  SELECT customer_id, min(invoice_date) AS f, max(invoice_date) AS r, count(DISTINCT invoice_id) AS n,
         date_diff('day', CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE)) AS period
  FROM inv GROUP BY customer_id
),
cohort AS (
  SELECT d.customer_id, d.f AS first_purchase_date, d.r AS recent_purchase_date, d.period AS purchasing_period,
         d.n AS count_of_invoices, rev.spent AS total_amount_spent,
         CASE WHEN d.f < TIMESTAMP '2017-12-31 00:00:00' AND d.period > 730 THEN 'long term customer'
              WHEN d.f > TIMESTAMP '2017-12-31 00:00:00' THEN 'new customer' END AS customer_category
  FROM d JOIN rev ON rev.customer_id = d.customer_id
),
genres AS (SELECT i.customer_id, count(DISTINCT t.genre_id) AS number_of_genres
           FROM cl AS l JOIN ci AS i ON l.invoice_id = i.invoice_id JOIN track AS t ON t.track_id = l.track_id
           GROUP BY i.customer_id),
units AS (SELECT i.customer_id, l.track_id, sum(l.quantity) AS u
          FROM cl AS l JOIN ci AS i ON l.invoice_id = i.invoice_id JOIN track AS t ON t.track_id = l.track_id
          GROUP BY 1, 2),
top AS (SELECT customer_id, track_id AS top_track_id FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY u DESC NULLS LAST, track_id) AS rn FROM units)
        WHERE rn = 1),
lapsed AS (SELECT customer_id FROM ci GROUP BY customer_id
           HAVING bool_or(invoice_date < TIMESTAMP '2020-09-30 00:00:00')
              AND NOT bool_or(invoice_date BETWEEN TIMESTAMP '2020-09-30 00:00:00' AND TIMESTAMP '2020-12-30 00:00:00'))
SELECT c.customer_id, c.country, p.total_spent, p.total_purchases, p.last_purchase_date, p.average_basket_size,
       co.customer_category, coalesce(g.number_of_genres, 0) AS number_of_genres, t.top_track_id,
       l.customer_id IS NOT NULL AS is_lapsed
FROM store_customer AS c
LEFT JOIN profile AS p ON p.customer_id = c.customer_id
LEFT JOIN cohort AS co ON co.customer_id = c.customer_id
LEFT JOIN genres AS g ON g.customer_id = c.customer_id
LEFT JOIN top AS t ON t.customer_id = c.customer_id
LEFT JOIN lapsed AS l ON l.customer_id = c.customer_id
