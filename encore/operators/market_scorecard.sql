-- Per billing country: revenue, invoices, customers and six-month churn.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
m AS (SELECT billing_country, sum(total) AS revenue, count(DISTINCT invoice_id) AS invoices,
             count(DISTINCT customer_id) AS customers FROM ci GROUP BY billing_country),
f AS (
  SELECT billing_country, customer_id, bool_or(invoice_date < TIMESTAMP '2020-06-30 00:00:00') AS e,
         bool_or(invoice_date BETWEEN TIMESTAMP '2020-06-30 00:00:00' AND TIMESTAMP '2020-12-30 00:00:00') AS r
  FROM ci GROUP BY billing_country, customer_id
),
k AS (
  SELECT billing_country, count(*) FILTER (WHERE e) AS ne,
         CASE WHEN billing_country IS NULL THEN 0 ELSE count(*) FILTER (WHERE e AND NOT r) END AS nc
  FROM f GROUP BY billing_country HAVING count(*) FILTER (WHERE e) > 0
)
SELECT m.billing_country, m.revenue, m.invoices, m.customers, k.ne AS n_cust_in_earlier_period,
       k.nc AS n_customers_churned, ((2 * (k.nc * 100) * 100 + (k.ne)) // (2 * (k.ne))) / 100.0 AS churn_rate
FROM m LEFT JOIN k ON k.billing_country IS NOT DISTINCT FROM m.billing_country
