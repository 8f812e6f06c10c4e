-- Yearly header revenue of each market and the change from the year before, by what its customers did.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
spend AS (SELECT billing_country AS c, customer_id, year(invoice_date) AS y, sum(coalesce(total, 0)) AS v FROM ci GROUP BY ALL),
years AS (SELECT c, unnest(generate_series(min(y), (SELECT max(y) FROM spend))) AS y FROM spend GROUP BY c),
customers AS (SELECT c, customer_id, min(y) AS first FROM spend GROUP BY ALL),
both_years AS (
  SELECT years.c, years.y, u.first, a.v AS before, b.v AS now
  FROM years JOIN customers AS u ON u.c IS NOT DISTINCT FROM years.c
  LEFT JOIN spend AS a ON a.c IS NOT DISTINCT FROM years.c AND a.customer_id = u.customer_id AND a.y = years.y - 1
  LEFT JOIN spend AS b ON b.c IS NOT DISTINCT FROM years.c AND b.customer_id = u.customer_id AND b.y = years.y
)
SELECT c AS billing_country, y AS revenue_year, coalesce(sum(before), 0) AS revenue_before,
       coalesce(sum(now) FILTER (before IS NULL AND first = y), 0) AS from_new,
       coalesce(sum(now) FILTER (before IS NULL AND first < y), 0) AS from_returning,
       coalesce(sum(now - before) FILTER (now > before), 0) AS from_growing,
       coalesce(sum(now - before) FILTER (now < before), 0) AS from_shrinking,
       coalesce(-sum(before) FILTER (now IS NULL), 0) AS from_lost, coalesce(sum(now), 0) AS revenue
FROM both_years GROUP BY c, y
