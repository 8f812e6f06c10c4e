-- Current invoices per purchase month, those delivered more than 7 days late and the worst delay.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
d AS (SELECT date_trunc('month', invoice_date) AS invoice_month,
             (epoch_us(loaded_at) - epoch_us(invoice_date)) / 86400000000.0 AS delay FROM ci)
SELECT invoice_month, count(*) AS invoices, count(*) FILTER (WHERE delay > 7) AS late_invoices,
       max(delay) AS max_delay_days
FROM d GROUP BY invoice_month
