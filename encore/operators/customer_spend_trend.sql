-- Header spend per customer and year, with the change from the year before.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
y AS (SELECT customer_id, year(invoice_date) AS year, count(DISTINCT invoice_id) AS invoices, sum(total) AS spent
      FROM ci GROUP BY customer_id, year(invoice_date))
SELECT a.customer_id, a.year, a.invoices, a.spent, b.spent AS prev_year_spent, a.spent - b.spent AS spend_change
FROM y AS a LEFT JOIN y AS b ON b.customer_id = a.customer_id AND b.year = a.year - 1
