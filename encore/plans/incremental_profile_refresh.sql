-- The purchase profile over the whole feed, which the incremental refresh must reach.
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
)
SELECT s.customer_id, s.total_spent,
       ((2 * (CAST((s.total_spent) * 100 AS HUGEINT)) + (s.total_purchases)) // (2 * (s.total_purchases))) / 100.0 AS avg_order_value,
       s.last_purchase_date,
       date_diff('day', CAST(s.last_purchase_date AS DATE), DATE '2020-12-30') AS days_since_last_purchase,
       s.total_purchases,
       ((2 * (b.lines) * 100 + (b.k)) // (2 * (b.k))) / 100.0 AS average_basket_size
FROM spend AS s JOIN basket AS b ON s.customer_id = b.customer_id
