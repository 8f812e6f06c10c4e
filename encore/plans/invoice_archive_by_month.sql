-- Current invoices with their year and month of purchase.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1)
SELECT *, year(invoice_date) AS invoice_year, month(invoice_date) AS invoice_month FROM ci
