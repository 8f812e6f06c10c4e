-- Each genre's sales, share and rank in the USA beside all other known markets.
WITH ci AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
cl AS (SELECT * FROM invoice_line QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY loaded_at DESC) = 1),
sold AS (
  SELECT g.genre_id, g.name,
         coalesce(sum(l.unit_price * l.quantity) FILTER (i.billing_country = 'USA'), 0) AS market_sales,
         coalesce(sum(l.unit_price * l.quantity) FILTER (i.billing_country <> 'USA'), 0) AS abroad_sales
  FROM cl AS l JOIN ci AS i USING (invoice_id) JOIN track AS t USING (track_id) JOIN genre AS g ON g.genre_id = t.genre_id
  WHERE i.billing_country IS NOT NULL GROUP BY ALL
),
shared AS (
  SELECT *, round(100 * market_sales::DOUBLE / nullif(sum(market_sales) OVER (), 0), 2) AS market_share,
         round(100 * abroad_sales::DOUBLE / nullif(sum(abroad_sales) OVER (), 0), 2) AS abroad_share
  FROM sold
)
SELECT *, round(market_share - abroad_share, 2) AS share_difference,
       dense_rank() OVER (ORDER BY market_sales DESC) AS market_rank, dense_rank() OVER (ORDER BY abroad_sales DESC) AS abroad_rank
FROM shared
