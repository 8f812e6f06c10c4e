-- Means of active and inactive customers as of 2020-12-30, and the genre that earns most from each.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
baskets AS (
  SELECT i.customer_id, i.invoice_id, count(DISTINCT l.invoice_line_id) AS n
  FROM ci AS i JOIN cl AS l ON l.invoice_id = i.invoice_id
  GROUP BY i.customer_id, i.invoice_id
),
basket AS (SELECT customer_id, sum(n) AS lines, count(*) AS k FROM baskets GROUP BY customer_id),
spend AS (
  SELECT customer_id, sum(total) AS total_spent, count(DISTINCT invoice_id) AS total_purchases,
         max(invoice_date) AS last_purchase_date
  FROM ci GROUP BY customer_id
),
profile AS (
SELECT s.customer_id, s.total_spent,
       ((2 * (CAST((s.total_spent) * 100 AS HUGEINT)) + (s.total_purchases)) // (2 * (s.total_purchases))) / 100.0 AS avg_order_value,
       s.last_purchase_date,
       date_diff('day', CAST(s.last_purchase_date AS DATE), DATE '2020-12-30') AS days_since_last_purchase,
       s.total_purchases,
       ((2 * (b.lines) * 100 + (b.k)) // (2 * (b.k))) / 100.0 AS average_basket_size
FROM spend AS s JOIN basket AS b ON s.customer_id = b.customer_id
),
people AS (
  SELECT p.*, CASE WHEN days_since_last_purchase <= 180 THEN 'Active' ELSE 'Inactive' END AS activity_status,
         (SELECT date_diff('day', min(invoice_date)::DATE, max(invoice_date)::DATE) FROM ci WHERE ci.customer_id = p.customer_id) AS tenure
  FROM profile AS p
),
spent AS (
  SELECT i.customer_id, t.genre_id, sum(l.unit_price * l.quantity) AS spent
  FROM cl AS l JOIN ci AS i USING (invoice_id) JOIN track AS t USING (track_id) WHERE t.genre_id IS NOT NULL GROUP BY ALL
),
breadth AS (SELECT customer_id, count(*) AS genres FROM spent GROUP BY ALL),
best AS (
  SELECT activity_status, g.name FROM spent JOIN people USING (customer_id) JOIN genre AS g USING (genre_id)
  GROUP BY activity_status, g.genre_id, g.name
  QUALIFY row_number() OVER (PARTITION BY activity_status ORDER BY sum(spent) DESC NULLS LAST, g.genre_id) = 1
)
SELECT p.activity_status, count(*) AS customers, round(avg(total_spent), 2) AS mean_total_spent, round(avg(avg_order_value), 2) AS mean_order_value,
       round(avg(total_purchases), 2) AS mean_purchases, round(avg(average_basket_size), 2) AS mean_basket_size,
       round(avg(tenure), 2) AS mean_tenure_days, round(avg(coalesce(genres, 0)), 2) AS mean_genres, any_value(best.name) AS top_genre
FROM people AS p LEFT JOIN breadth USING (customer_id) LEFT JOIN best USING (activity_status) GROUP BY p.activity_status
