-- Header revenue, invoices and buying customers per billing country and month of purchase.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1)
SELECT date_trunc('month', invoice_date) AS month, billing_country, sum(total) AS revenue,
       count(DISTINCT invoice_id) AS invoices, count(DISTINCT customer_id) AS customers
FROM ci GROUP BY date_trunc('month', invoice_date), billing_country
