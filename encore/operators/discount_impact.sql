-- Purchases within 180 days of discounted and of full-price invoices, per market.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
listed AS (
  SELECT cl.invoice_id, sum(t.unit_price * cl.quantity) AS list_value FROM cl LEFT JOIN track AS t USING (track_id)
  GROUP BY 1 HAVING count(*) = count(t.unit_price * cl.quantity)
),
judged AS (
  SELECT i.*, l.list_value FROM ci AS i JOIN listed AS l USING (invoice_id)
  WHERE i.total IS NOT NULL AND i.invoice_date <= TIMESTAMP '2020-12-30' - INTERVAL 180 DAY
),
followed AS (
  SELECT j.invoice_id, j.billing_country, j.total, j.list_value, count(n.invoice_id) AS n_next, (100 * coalesce(sum(n.total), 0))::HUGEINT AS cents
  FROM judged AS j LEFT JOIN ci AS n
    ON n.customer_id = j.customer_id AND n.invoice_date > j.invoice_date AND n.invoice_date <= j.invoice_date + INTERVAL 180 DAY
  GROUP BY ALL
)
SELECT billing_country, total < list_value AS discounted, count(*) AS invoices, sum(greatest(list_value - total, 0)) AS discount_given,
       (20000 * count_if(n_next > 0) + count(*)) // (2 * count(*)) / 100 AS return_percent,
       sign(sum(cents)) * ((2 * abs(sum(cents))::HUGEINT + count(*)) // (2 * count(*))) / 100 AS mean_next_spend
FROM followed GROUP BY 1, 2
