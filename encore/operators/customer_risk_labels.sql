-- Five risk labels per (customer, billing country) from recency and thirds of purchases and spend.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
acct AS (SELECT i.* FROM ci AS i JOIN store_customer AS c ON c.customer_id = i.customer_id),
pair AS (
  SELECT customer_id, billing_country, sum(total) AS total_spent, count(DISTINCT invoice_id) AS total_purchases,
         max(invoice_date) AS last_purchase_date
  FROM acct GROUP BY customer_id, billing_country
),
per_invoice AS (
  SELECT a.customer_id, a.invoice_id, count(*) AS n
  FROM acct AS a JOIN cl AS l ON l.invoice_id = a.invoice_id GROUP BY a.customer_id, a.invoice_id
),
basket AS (SELECT customer_id, sum(n) AS s, count(*) AS k FROM per_invoice GROUP BY customer_id),
profile AS (
  SELECT p.customer_id, p.billing_country, p.total_spent,
         ((2 * (CAST((p.total_spent) * 100 AS HUGEINT)) + (p.total_purchases)) // (2 * (p.total_purchases))) / 100.0 AS avg_spend_per_transaction,
         p.last_purchase_date,
         date_diff('day', CAST(p.last_purchase_date AS DATE), DATE '2020-12-30') AS days_since_last_purchase,
         p.total_purchases,
         ((2 * (b.s) * 100 + (b.k)) // (2 * (b.k))) / 100.0 AS average_basket_size
  FROM pair AS p JOIN basket AS b ON b.customer_id = p.customer_id
),
tiled AS (
  SELECT *, ntile(3) OVER (ORDER BY total_purchases ASC NULLS FIRST, customer_id, billing_country NULLS FIRST) AS ft, ntile(3) OVER (ORDER BY total_spent ASC NULLS FIRST, customer_id, billing_country NULLS FIRST) AS st FROM profile
),
labelled AS (
  SELECT customer_id, billing_country, total_spent, avg_spend_per_transaction, last_purchase_date,
         days_since_last_purchase, total_purchases, average_basket_size,
         CASE WHEN days_since_last_purchase > 180 AND ft = 1 THEN 'Critical Risk'
              WHEN days_since_last_purchase > 180 THEN 'High Risk(churn risk)'
              WHEN ft = 1 THEN 'Medium Risk(low freq risk)'
              WHEN st = 1 THEN 'Low Spender(value risk)'
              ELSE 'Low Risk' END AS risk_profiling
  FROM tiled
)
SELECT * FROM labelled
