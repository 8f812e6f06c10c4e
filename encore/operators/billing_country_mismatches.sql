-- Customers billed in a country other than their home country.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1)
SELECT DISTINCT c.customer_id, c.country, i.billing_country
FROM ci AS i JOIN store_customer AS c ON c.customer_id = i.customer_id
WHERE i.billing_country <> c.country
