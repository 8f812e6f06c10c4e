-- Header revenue and invoices per city with state, country and grand-total subtotals.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1)
SELECT CASE grouping(billing_country, billing_state, billing_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            WHEN 3 THEN 'country' ELSE 'all' END AS level,
       billing_country, billing_state, billing_city, sum(total) AS revenue, count(DISTINCT invoice_id) AS invoices
FROM ci GROUP BY ROLLUP (billing_country, billing_state, billing_city)
