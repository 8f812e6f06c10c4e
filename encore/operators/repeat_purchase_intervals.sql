-- Mean and longest gap between consecutive purchases per repeat customer.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
g AS (SELECT customer_id, (epoch_us(invoice_date) - epoch_us(lag(invoice_date) OVER (PARTITION BY customer_id
             ORDER BY invoice_date))) / 86400000000.0 AS gap FROM ci)
SELECT customer_id, count(*) AS n_invoices, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
