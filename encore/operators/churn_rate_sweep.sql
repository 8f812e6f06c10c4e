-- Six-month churn measured on the first day of every month, 2017-01 to 2021-01.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
pts AS (SELECT unnest(generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 MONTH)) AS as_of),
f AS (
  SELECT p.as_of, c.customer_id,
         bool_or(c.invoice_date < p.as_of - INTERVAL 6 MONTH) AS e,
         bool_or(c.invoice_date BETWEEN p.as_of - INTERVAL 6 MONTH AND p.as_of) AS r
  FROM pts AS p CROSS JOIN ci AS c GROUP BY p.as_of, c.customer_id
),
k AS (SELECT as_of, count(*) FILTER (WHERE e) AS n_earlier, count(*) FILTER (WHERE e AND NOT r) AS n_churned
      FROM f GROUP BY as_of)
SELECT p.as_of, coalesce(k.n_earlier, 0) AS n_earlier, coalesce(k.n_churned, 0) AS n_churned,
       CASE WHEN coalesce(k.n_earlier, 0) = 0 THEN NULL ELSE ((2 * (k.n_churned * 100) * 100 + (k.n_earlier)) // (2 * (k.n_earlier))) / 100.0 END
         AS churn_rate_percent
FROM pts AS p LEFT JOIN k ON k.as_of = p.as_of
