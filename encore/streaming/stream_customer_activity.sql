-- First and last purchase, invoices and spend per customer over current invoices.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1)
SELECT customer_id, min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date,
       count(DISTINCT invoice_id) AS invoices, sum(total) AS spent
FROM ci GROUP BY customer_id
