-- Share of each first-purchase-month cohort active in each later month.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
act AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM ci),
first AS (SELECT customer_id, min(m) AS cohort_month FROM act GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month),
off AS (
  SELECT f.cohort_month, (year(a.m) - year(f.cohort_month)) * 12 + month(a.m) - month(f.cohort_month) AS month_offset,
         count(*) AS active_customers
  FROM act AS a JOIN first AS f ON f.customer_id = a.customer_id GROUP BY 1, 2
)
SELECT o.cohort_month, o.month_offset, s.cohort_size, o.active_customers,
       ((2 * (o.active_customers * 100) * 100 + (s.cohort_size)) // (2 * (s.cohort_size))) / 100.0 AS retention_percent
FROM off AS o JOIN sizes AS s ON s.cohort_month = o.cohort_month
