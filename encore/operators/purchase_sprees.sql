-- Runs of a customer's invoices in which each comes less than 14 full days after the one before.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
marked AS (
  SELECT *, coalesce(invoice_date >= lag(invoice_date) OVER w + INTERVAL 14 DAY, true)::INT AS begins
  FROM ci WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS spree FROM marked)
SELECT customer_id, min(invoice_date) AS spree_start, max(invoice_date) AS spree_end, count(*) AS invoices, sum(coalesce(total, 0)) AS spent
FROM numbered GROUP BY customer_id, spree
