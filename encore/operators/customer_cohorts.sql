-- Long-term, new or unlabelled buying accounts around 2017-12-31.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1), cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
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
)
SELECT * FROM cohort
