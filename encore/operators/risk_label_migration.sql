-- Moves between risk labels from one quarter's start to the next, each snapshot labelled from the purchases up to it.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
snapshots AS (
  SELECT unnest(generate_series(date_trunc('quarter', min(invoice_date)) + INTERVAL 3 MONTH, date_trunc('quarter', max(invoice_date)),
                                INTERVAL 3 MONTH))::TIMESTAMP AS snapshot FROM ci
),
past AS (
  SELECT s.snapshot, i.*, EXISTS (SELECT 1 FROM cl WHERE cl.invoice_id = i.invoice_id) AS has_lines
  FROM snapshots AS s JOIN ci AS i ON i.invoice_date <= s.snapshot JOIN store_customer AS c ON c.customer_id = i.customer_id
),
profile AS (
  SELECT snapshot, customer_id, billing_country, count(*) AS purchases, sum(total) AS spent, max(invoice_date) AS last
  FROM past WHERE (snapshot, customer_id) IN (SELECT (snapshot, customer_id) FROM past WHERE has_lines) GROUP BY ALL
),
tiled AS (
  SELECT *, date_diff('day', last::DATE, snapshot::DATE) > 180 AS inactive,
         ntile(3) OVER (PARTITION BY snapshot ORDER BY purchases, customer_id, billing_country NULLS FIRST) AS freq,
         ntile(3) OVER (PARTITION BY snapshot ORDER BY spent NULLS FIRST, customer_id, billing_country NULLS FIRST) AS spend
  FROM profile
),
labelled AS (
  SELECT snapshot, customer_id, billing_country,
         CASE WHEN inactive AND freq = 1 THEN 'Critical Risk' WHEN inactive THEN 'High Risk(churn risk)'
              WHEN freq = 1 THEN 'Medium Risk(low freq risk)' WHEN spend = 1 THEN 'Low Spender(value risk)' ELSE 'Low Risk' END AS label
  FROM tiled
)
SELECT now.snapshot AS snapshot_date, before.label AS from_label, now.label AS to_label, count(*) AS n_labelled
FROM labelled AS now LEFT JOIN labelled AS before
  ON before.snapshot = now.snapshot - INTERVAL 3 MONTH AND before.customer_id = now.customer_id AND before.billing_country IS NOT DISTINCT FROM now.billing_country
GROUP BY ALL
