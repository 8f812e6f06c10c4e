-- Header revenue of each month as known at the start of every later month, beside its revenue by the whole feed.
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', least((SELECT min(invoice_date) FROM invoice), (SELECT min(loaded_at) FROM invoice))),
                                date_trunc('month', (SELECT max(loaded_at) FROM invoice)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::TIMESTAMP AS known_at
),
known AS (
  SELECT m.known_at, i.* FROM months AS m JOIN invoice AS i ON i.loaded_at < m.known_at
  QUALIFY row_number() OVER (PARTITION BY m.known_at, i.invoice_id ORDER BY i.loaded_at DESC) = 1
),
now AS (
  SELECT date_trunc('month', invoice_date) AS revenue_month, sum(coalesce(total, 0)) AS final_revenue
  FROM (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1) GROUP BY 1
)
SELECT date_trunc('month', k.invoice_date)::TIMESTAMP AS revenue_month, k.known_at, count(*) AS invoices, sum(coalesce(k.total, 0)) AS revenue,
       coalesce(any_value(n.final_revenue), 0) AS final_revenue
FROM known AS k LEFT JOIN now AS n ON n.revenue_month = date_trunc('month', k.invoice_date)
WHERE k.known_at > date_trunc('month', k.invoice_date)
GROUP BY 1, 2
